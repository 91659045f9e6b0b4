"""Named queries: column checks, splits, folds, draws, scaling, profiles and cuts.

Each function takes (spark, data_dir) and returns a DataFrame; the ``*_SQL``
constants state the same result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit import FEATURES
from sevkit.functions.classes import classify_by_thresholds
from sevkit.operators import prepare, profile, sampling
from sevkit.plans import common
from sevkit.plans.common import LABELED_SQL, USABLE_SQL, h_sql, holdout_sql, stratified_sql
from sevkit.sources.tables import read_table

MAX_CUT_SETS = 10_000


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, features, severity and class (as int) of every observation."""
    return prepare.select_model_columns(common.obs(spark, data_dir))


SELECT_MODEL_COLUMNS_SQL = "SELECT id, qpa, pulse, resp, severity, CAST(label AS INTEGER) AS label FROM vital_obs"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 hash split of usable rows (seed 42)."""
    return common.holdout(spark, data_dir).select("id", "split")


HOLDOUT_SPLIT_SQL = f"SELECT id, split FROM ({holdout_sql(3, 10)})"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of labeled rows keeping class shares (seed 77)."""
    return common.stratified(spark, data_dir).select("id", "label", "split")


STRATIFIED_SPLIT_SQL = f"SELECT id, label, split FROM ({stratified_sql(1, 5, 77)})"


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of usable rows (seed 77)."""
    return sampling.kfold_assignment(common.usable(spark, data_dir), common.FOLDS, common.FOLD_SEED).select(
        "id", "fold"
    )


KFOLD_ASSIGNMENT_SQL = f"""
SELECT id, CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
                     ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM (SELECT id, row_number() OVER (ORDER BY {h_sql(77, 'fold')}, id) - 1 AS pos, count(*) OVER () AS n
      FROM ({USABLE_SQL}))"""


def stratified_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds dealt round-robin within each class (seed 77)."""
    return sampling.stratified_kfold_assignment(
        common.labeled(spark, data_dir), common.FOLDS, common.FOLD_SEED
    ).select("id", "label", "fold")


STRATIFIED_KFOLD_ASSIGNMENT_SQL = f"""
SELECT id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY {h_sql(77, 'fold')}, id) - 1) % 5 AS INTEGER) AS fold
FROM ({LABELED_SQL})"""


BOOTSTRAP_TREES, BOOTSTRAP_SEED = 20, 123


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each usable row is drawn by each of 20 bootstrap samples."""
    return sampling.bootstrap_weights(common.usable(spark, data_dir).select("id"), BOOTSTRAP_TREES, BOOTSTRAP_SEED)


BOOTSTRAP_WEIGHTS_SQL = f"""
WITH u AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p FROM ({USABLE_SQL})),
nn AS (SELECT count(*) AS n FROM u),
d AS (SELECT CAST(t.tree_id AS INTEGER) AS tree_id, unnest(range(nn.n)) AS j FROM range(20) t(tree_id), nn),
picks AS (SELECT tree_id,
                 CAST(concat('0x', substr(md5('123:boot:' || CAST(tree_id AS VARCHAR) || ':' || CAST(j AS VARCHAR)), 1, 15)) AS BIGINT) % nn.n AS p
          FROM d, nn)
SELECT tree_id, id, count(*) AS weight FROM picks JOIN u USING (p) GROUP BY tree_id, id"""


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 usable rows with the smallest sample hash (seed 42)."""
    return sampling.hash_sample(common.usable(spark, data_dir), 100, 42, "sample").select("id", *FEATURES)


BACKGROUND_SAMPLE_SQL = f"""
SELECT id, qpa, pulse, resp FROM ({USABLE_SQL}) ORDER BY {h_sql(42, 'sample')}, id LIMIT 100"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the features from training-row moments (80/20 split, seed 42)."""
    split = common.holdout(spark, data_dir, common.MLP_HOLDOUT_FRACTION)
    moments = prepare.collect_moments(prepare.feature_moments(split.filter(F.col("split") == "train")))
    return prepare.standardize(split, moments).select("id", "qpa_z", "pulse_z", "resp_z")


STANDARDIZE_FEATURES_SQL = f"""
WITH s AS ({holdout_sql(1, 5)}),
m AS (SELECT avg(qpa) mq, var_pop(qpa) vq, avg(pulse) mp, var_pop(pulse) vp, avg(resp) mr, var_pop(resp) vr
      FROM s WHERE split = 'train')
SELECT id, (qpa - mq) / greatest(sqrt(vq), 1e-7) AS qpa_z, (pulse - mp) / greatest(sqrt(vp), 1e-7) AS pulse_z,
       (resp - mr) / greatest(sqrt(vr), 1e-7) AS resp_z
FROM s, m"""


def classify_by_thresholds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every observation under every stored cut set, first match winning.

    The cut sets are a small parameter table (checked below a bound); each set
    becomes a literal branch, so observations are classed in one narrow pass
    without a join."""
    cuts = read_table(spark, data_dir, "severity_cuts").limit(MAX_CUT_SETS + 1).collect()
    if len(cuts) > MAX_CUT_SETS:
        raise ValueError(f"more than {MAX_CUT_SETS} cut sets")
    observations = common.obs(spark, data_dir)
    if not cuts:
        return spark.createDataFrame([], "id bigint, cut_set string, class int")
    per_set = F.array(
        *[
            F.struct(
                F.lit(c["cut_set"]).alias("cut_set"),
                classify_by_thresholds(
                    F.col("severity"),
                    F.lit(c["t1"]).cast("double"),
                    F.lit(c["t2"]).cast("double"),
                    F.lit(c["t3"]).cast("double"),
                ).alias("class"),
            )
            for c in cuts
        ]
    )
    return observations.select("id", F.explode(per_set).alias("_c")).select(
        "id", F.col("_c.cut_set").alias("cut_set"), F.col("_c.class").cast("int").alias("class")
    )


CLASSIFY_BY_THRESHOLDS_SQL = """
SELECT o.id, c.cut_set,
       CAST(CASE WHEN o.severity IS NULL OR isnan(o.severity) THEN NULL WHEN o.severity < c.t1 THEN 1
                 WHEN o.severity < c.t2 THEN 2 WHEN o.severity < c.t3 THEN 3 ELSE 4 END AS INTEGER) AS class
FROM vital_obs o, severity_cuts c"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and severity statistics overall and per 70/30 split."""
    return profile.dataset_profile(common.obs(spark, data_dir), common.holdout(spark, data_dir))


DATASET_PROFILE_SQL = f"""
SELECT 'all' AS scope, count(*) AS rows,
       count(*) FILTER (WHERE qpa IS NOT NULL AND pulse IS NOT NULL AND resp IS NOT NULL AND severity IS NOT NULL) AS usable_rows,
       3 AS features, count(DISTINCT label) AS classes, avg(severity) AS severity_mean,
       min(severity) AS severity_min, max(severity) AS severity_max
FROM vital_obs
UNION ALL
SELECT split, count(*), count(*), 3, count(DISTINCT label), avg(severity), min(severity), max(severity)
FROM ({holdout_sql(3, 10)}) GROUP BY split"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted classes with display names, counts and 0-based index."""
    return profile.class_distribution(common.obs(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT label, 'Class ' || CAST(label AS VARCHAR) AS class_name, count(*) AS count,
       CAST(dense_rank() OVER (ORDER BY label) - 1 AS INTEGER) AS index
FROM vital_obs GROUP BY label"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights from the training rows of a 70/30 stratified split (seed 42)."""
    train = common.stratified(spark, data_dir, seed=42, fraction=0.3).filter(F.col("split") == "train")
    return profile.balanced_class_weights(train)


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH tr AS (SELECT * FROM ({stratified_sql(3, 10, 42)}) WHERE split = 'train'),
c AS (SELECT label, count(*) AS rows FROM tr GROUP BY label)
SELECT label, rows, (SELECT count(*) FROM tr) / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""


def class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity cut points between adjacent classes from training rows (80/20, seed 42)."""
    train = common.holdout(spark, data_dir, common.MLP_HOLDOUT_FRACTION).filter(F.col("split") == "train")
    return profile.class_thresholds(train)


CLASS_THRESHOLDS_SQL = f"""
WITH tr AS (SELECT * FROM ({holdout_sql(1, 5)}) WHERE split = 'train'),
m AS (SELECT label, min(severity) AS lo, max(severity) AS hi FROM tr GROUP BY label),
b AS (SELECT * FROM (VALUES (1), (2), (3)) v(boundary)),
pc AS (SELECT quantile_cont(severity, [0.25, 0.5, 0.75]) AS qs, count(*) AS n FROM tr)
SELECT CAST(b.boundary AS INTEGER) AS boundary,
       CASE WHEN a.hi IS NOT NULL AND c.lo IS NOT NULL THEN (a.hi + c.lo) / 2
            WHEN pc.n = 0 THEN [5.0, 10.0, 15.0][b.boundary]
            ELSE pc.qs[b.boundary] END AS threshold,
       NOT (a.hi IS NOT NULL AND c.lo IS NOT NULL) AS used_fallback
FROM b LEFT JOIN m a ON a.label = b.boundary LEFT JOIN m c ON c.label = b.boundary + 1, pc"""


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-bin severity histogram per class over the class's own range."""
    return profile.class_histogram(common.obs(spark, data_dir))


CLASS_HISTOGRAM_SQL = """
WITH r AS (SELECT label, severity FROM vital_obs WHERE severity IS NOT NULL),
g AS (SELECT label, min(severity) AS lo0, max(severity) AS hi0 FROM r GROUP BY label),
g3 AS (SELECT label, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              ((CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END) - (CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END)) / 15 AS w
       FROM g),
c AS (SELECT r.label, CAST(least(floor((r.severity - g3.lo) / g3.w), 14) AS INTEGER) AS bin, count(*) AS cnt
      FROM r JOIN g3 USING (label) GROUP BY ALL),
grid AS (SELECT label, lo, w, CAST(unnest(range(15)) AS INTEGER) AS bin FROM g3)
SELECT grid.label, grid.bin, lo + grid.bin * w AS bin_low, lo + (grid.bin + 1) * w AS bin_high,
       coalesce(cnt, 0) AS count
FROM grid LEFT JOIN c USING (label, bin)"""


def severity_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate severity quartiles per class and overall."""
    return profile.approx_quartiles(common.obs(spark, data_dir))


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/32 .. 31/32 quantiles of each feature, as bin edges."""
    return profile.feature_bin_edges(common.obs(spark, data_dir))


def feature_edges_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("q", T.IntegerType()), T.StructField("edge", T.DoubleType())]
    )
