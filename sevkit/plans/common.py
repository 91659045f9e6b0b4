"""Shared pieces of the named queries: table access and the standard splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sevkit.functions.hashing import row_hash_sql
from sevkit.operators import sampling
from sevkit.sources.tables import labeled_rows, read_table, usable_rows

HOLDOUT_SEED, HOLDOUT_FRACTION = 42, 0.3
MLP_HOLDOUT_FRACTION = 0.2
FOREST_SEED, FOREST_FRACTION = 77, 0.2
FOLD_SEED, FOLDS = 77, 5


def obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vital_obs")


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_rows(obs(spark, data_dir))


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_rows(obs(spark, data_dir))


def holdout(spark: SparkSession, data_dir: str, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Usable rows with the plain hash split (seed 42)."""
    return sampling.holdout_split(usable(spark, data_dir), fraction, HOLDOUT_SEED)


def stratified(
    spark: SparkSession, data_dir: str, seed: int = FOREST_SEED, fraction: float = FOREST_FRACTION
) -> DataFrame:
    """Labeled rows with the stratified split."""
    return sampling.stratified_split(labeled(spark, data_dir), fraction, seed)


# SQL pieces for the oracle queries over views named like the tables.
USABLE_SQL = (
    "SELECT * FROM vital_obs WHERE qpa IS NOT NULL AND pulse IS NOT NULL "
    "AND resp IS NOT NULL AND severity IS NOT NULL"
)
LABELED_SQL = "SELECT * FROM vital_obs WHERE qpa IS NOT NULL AND pulse IS NOT NULL AND resp IS NOT NULL"


def h_sql(seed, purpose, key="id") -> str:
    return row_hash_sql(seed, purpose, key)


def holdout_sql(fraction_num: int, fraction_den: int, seed: int = 42) -> str:
    """SQL for the usable rows with a ``split`` column (first ceil(f * n) by hash)."""
    return f"""
    SELECT u.*, CASE WHEN pos < (n * {fraction_num} + {fraction_den - 1}) // {fraction_den}
                THEN 'validation' ELSE 'train' END AS split
    FROM (SELECT *, row_number() OVER (ORDER BY {h_sql(seed, 'split')}, id) - 1 AS pos,
                 count(*) OVER () AS n
          FROM ({USABLE_SQL})) u"""


def stratified_sql(fraction_num: int, fraction_den: int, seed: int) -> str:
    """SQL for labeled rows with the stratified ``split`` column and its fallback."""
    return f"""
    WITH r AS (SELECT *, {h_sql(seed, 'split')} AS h FROM ({LABELED_SQL})),
    c AS (SELECT label, count(*) AS nc FROM r GROUP BY label),
    t AS (SELECT sum(nc) AS n, count(*) AS k, min(nc) AS mn,
                 (sum(nc) * {fraction_num} + {fraction_den - 1}) // {fraction_den} AS m FROM c),
    q AS (SELECT label, (nc * {fraction_num}) // {fraction_den} AS q0,
                 (nc * {fraction_num}) % {fraction_den} AS rem FROM c),
    o AS (SELECT q.*, row_number() OVER (ORDER BY rem DESC, label) AS rk FROM q),
    quota AS (SELECT o.label, o.q0 + CASE WHEN o.rk <= t.m - (SELECT sum(q0) FROM q) THEN 1 ELSE 0 END AS quota
              FROM o, t),
    ranked AS (SELECT r.*, row_number() OVER (PARTITION BY label ORDER BY h, id) - 1 AS pc,
                      row_number() OVER (ORDER BY h, id) - 1 AS pa FROM r)
    SELECT ranked.* EXCLUDE (h, pc, pa),
           CASE WHEN t.k >= 2 AND t.mn >= 5
                THEN CASE WHEN pc < quota THEN 'validation' ELSE 'train' END
                ELSE CASE WHEN pa < t.m THEN 'validation' ELSE 'train' END END AS split
    FROM ranked JOIN quota USING (label), t"""
