"""Distributed positions: the 0-based rank of each row in a total order.

A global ``Window.orderBy`` would pull every row into one task. Instead rows
are cut into ordered buckets whose sizes are bounded by construction, bucket
sizes are counted (a small table), running offsets are computed over that
small table and broadcast back, and ``row_number`` runs within each bucket.

Two bucketings are offered:

* by the top bits of a uniform 60-bit hash (``hash_positions``) - buckets are
  balanced whatever the key distribution, so a hot class cannot skew them;
* by approximate quantiles of a numeric key (``ordered_positions``), using
  Spark ML's ``Bucketizer`` (a JVM binary search) on the edges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevkit.functions.hashing import HASH_BITS

ROWS_PER_BUCKET = 1 << 16
MIN_BUCKET_BITS = 3
MAX_BUCKET_BITS = 16


def bucket_bits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Number of hash bits so that each bucket holds about ``rows_per_bucket`` rows."""
    if n_rows <= 0:
        return MIN_BUCKET_BITS
    bits = math.ceil(math.log2(max(1.0, n_rows / rows_per_bucket)))
    return max(MIN_BUCKET_BITS, min(MAX_BUCKET_BITS, bits))


def _positions(
    keyed: DataFrame, order: Sequence[Column | str], by: Sequence[str], pos_col: str
) -> DataFrame:
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, "_bucket", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset")
    )
    # The offset table has one row per (group, bucket): at most 2**16 buckets per group.
    joined = keyed.join(F.broadcast(offsets), [*by, "_bucket"])
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return joined.withColumn(
        pos_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    ).drop("_bucket", "_offset")


def hash_positions(
    df: DataFrame,
    hash_col: str,
    id_col: str = "id",
    by: Sequence[str] = (),
    n_rows: int | None = None,
    pos_col: str = "pos",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row within its ``by`` group
    in (``hash_col``, ``id_col``) order. ``hash_col`` must be a 60-bit row hash."""
    if n_rows is None:
        n_rows = df.count()
    bits = bucket_bits(n_rows, rows_per_bucket)
    keyed = df.withColumn("_bucket", F.shiftright(F.col(hash_col), HASH_BITS - bits))
    return _positions(keyed, [F.col(hash_col), F.col(id_col)], by, pos_col)


def quantile_edges(df: DataFrame, col: str, n_buckets: int, accuracy: int = 10000) -> list[float]:
    """Strictly increasing approximate quantile edges of ``col`` (at most n_buckets - 1)."""
    if n_buckets <= 1:
        return []
    probs = [k / n_buckets for k in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("e")).first()
    edges = sorted(set(row["e"] or []))
    return [float(e) for e in edges]


def bucketize(df: DataFrame, col: str, edges: Sequence[float], out_col: str) -> DataFrame:
    """Bucket index of ``col`` among ``edges`` (JVM binary search); nulls keep bucket -1."""
    if not edges:
        return df.withColumn(out_col, F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    tmp = f"_{out_col}_d"
    splits = [-math.inf, *edges, math.inf]
    staged = df.withColumn(tmp, F.col(col).cast("double"))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=out_col, handleInvalid="keep").transform(staged)
    n_valid = len(splits) - 1
    return out.withColumn(
        out_col,
        F.when(F.col(col).isNull() | (F.col(out_col) >= n_valid), F.lit(-1)).otherwise(F.col(out_col).cast("int")),
    ).drop(tmp)


def ordered_positions(
    df: DataFrame,
    order_col: str,
    n_rows: int | None = None,
    pos_col: str = "pos",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ascending ``order_col``
    order (``order_col`` unique and non-null), via quantile range buckets."""
    if n_rows is None:
        n_rows = df.count()
    n_buckets = 1 << bucket_bits(n_rows, rows_per_bucket)
    edges = quantile_edges(df, order_col, n_buckets)
    keyed = bucketize(df, order_col, edges, "_bucket")
    return _positions(keyed, [F.col(order_col)], (), pos_col)
