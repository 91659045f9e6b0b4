"""Reproducible splits, folds, bootstrap draws and samples.

Every operator orders rows by the seeded row hash (then id), so membership is
a pure function of (seed, id) and does not change with partitioning. Sizes are
exact: quotas use rational arithmetic on the row counts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit.functions.hashing import row_hash
from sevkit.operators.ranking import hash_positions, ordered_positions

MAX_CLASSES = 100_000


def _fraction(value: float) -> Fraction:
    return Fraction(str(value))


def validation_size(n: int, fraction: float) -> int:
    """ceil(fraction * n), computed exactly."""
    fr = _fraction(fraction)
    return -((-n * fr.numerator) // fr.denominator)


def holdout_split(
    df: DataFrame, fraction: float, seed: int, purpose: str = "split", id_col: str = "id"
) -> DataFrame:
    """Add ``split``: the first ceil(fraction * n) rows in (H(seed, purpose, id), id)
    order are 'validation', the rest 'train'. Also adds the hash position ``pos``."""
    n = df.count()
    m = validation_size(n, fraction)
    ranked = hash_positions(df.withColumn("_h", row_hash(seed, purpose, id_col)), "_h", id_col, n_rows=n)
    return ranked.withColumn(
        "split", F.when(F.col("pos") < m, F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_h")


def stratified_quotas(class_counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Per-class validation quotas: floor(f * n_c), then the remaining units of
    ceil(f * n) go one each to the largest fractional parts, ties to the smaller class."""
    fr = _fraction(fraction)
    n = sum(class_counts.values())
    m = validation_size(n, fraction)
    quotas = {c: (cnt * fr.numerator) // fr.denominator for c, cnt in class_counts.items()}
    remaining = m - sum(quotas.values())
    remainders = sorted(
        class_counts, key=lambda c: (-((class_counts[c] * fr.numerator) % fr.denominator), c)
    )
    for c in remainders[: max(0, remaining)]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    fraction: float,
    seed: int,
    label_col: str = "label",
    id_col: str = "id",
    min_class_rows: int = 5,
    purpose: str = "split",
) -> DataFrame:
    """Add ``split`` keeping each class's share of validation rows (exact quotas).

    Falls back to a plain hash split when there are fewer than 2 classes or the
    rarest class has fewer than ``min_class_rows`` rows."""
    counts_rows = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(counts_rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label_col!r}")
    class_counts = {r[label_col]: r["count"] for r in counts_rows}
    hashed = df.withColumn("_h", row_hash(seed, purpose, id_col))
    n = sum(class_counts.values())
    if len(class_counts) < 2 or min(class_counts.values()) < min_class_rows:
        m = validation_size(n, fraction)
        ranked = hash_positions(hashed, "_h", id_col, n_rows=n)
        return ranked.withColumn(
            "split", F.when(F.col("pos") < m, F.lit("validation")).otherwise(F.lit("train"))
        ).drop("_h")
    quotas = stratified_quotas(class_counts, fraction)
    label_type = df.schema[label_col].dataType
    quota_df = df.sparkSession.createDataFrame(
        list(quotas.items()),
        T.StructType([T.StructField(label_col, label_type), T.StructField("_quota", T.LongType())]),
    )
    ranked = hash_positions(hashed, "_h", id_col, by=[label_col], n_rows=n)
    # One row per class: a bounded side.
    out = ranked.join(F.broadcast(quota_df), label_col, "left")
    return out.withColumn(
        "split", F.when(F.col("pos") < F.col("_quota"), F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_h", "_quota")


def kfold_assignment(
    df: DataFrame, k: int, seed: int, purpose: str = "fold", id_col: str = "id"
) -> DataFrame:
    """Add ``fold``: rows in (H(seed, purpose, id), id) order laid out in k
    consecutive folds; the first n mod k folds hold one row more."""
    n = df.count()
    q, r = divmod(n, k)
    ranked = hash_positions(df.withColumn("_h", row_hash(seed, purpose, id_col)), "_h", id_col, n_rows=n)
    big = r * (q + 1)
    pos = F.col("pos")
    fold = F.when(pos < big, F.floor(pos / F.lit(q + 1)))
    fold = fold.otherwise(F.lit(r) + F.floor((pos - F.lit(big)) / F.lit(max(q, 1))))
    return ranked.withColumn("fold", fold.cast("int")).drop("_h")


def stratified_kfold_assignment(
    df: DataFrame, k: int, seed: int, label_col: str = "label", purpose: str = "fold", id_col: str = "id"
) -> DataFrame:
    """Add ``fold``: within each class, rows in hash order are dealt round-robin
    into k folds, so a class's count differs by at most one between folds."""
    n = df.count()
    ranked = hash_positions(
        df.withColumn("_h", row_hash(seed, purpose, id_col)), "_h", id_col, by=[label_col], n_rows=n
    )
    return ranked.withColumn("fold", (F.col("pos") % F.lit(k)).cast("int")).drop("_h")


def bootstrap_weights(df: DataFrame, n_trees: int, seed: int, id_col: str = "id") -> DataFrame:
    """For each tree t, n draws with replacement: draw j of tree t picks the row at
    id-order position H(seed, 'boot:t', j) mod n. Returns (tree_id, <id_col>, weight)
    with weight >= 1; the weights of a tree sum to n."""
    n = df.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame(
            [], f"tree_id int, {id_col} bigint, weight bigint"
        )
    positioned = ordered_positions(df.select(id_col), id_col, n_rows=n)
    counts = _draws(spark, n, n_trees, seed).groupBy("tree_id", "pos").agg(F.count(F.lit(1)).alias("weight"))
    return counts.join(positioned, "pos").select("tree_id", id_col, "weight")


def _draws(spark: SparkSession, n: int, n_trees: int, seed: int) -> DataFrame:
    """(tree_id, pos): one row for each draw of ``bootstrap_weights``."""
    draws = spark.range(0, n_trees * n).select(
        (F.col("id") / F.lit(n)).cast("long").cast("int").alias("tree_id"),
        (F.col("id") % F.lit(n)).alias("_j"),
    )
    text = F.concat(F.lit(f"{seed}:boot:"), F.col("tree_id").cast("string"), F.lit(":"), F.col("_j").cast("string"))
    return draws.select(
        "tree_id",
        F.pmod(F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint"), F.lit(n)).alias("pos"),
    )


def bootstrap_rows(df: DataFrame, n_trees: int, seed: int, id_col: str = "id", first_tree: int = 0) -> DataFrame:
    """The rows of ``df`` that any tree draws, once each, with ``trees``: (key, w) of every tree that draws it, numbered from
    ``first_tree``, and how often. The draws are those of ``bootstrap_weights``. They are shuffled once, by row."""
    n = df.count()
    tree = F.struct((F.col("tree_id") + first_tree).alias("key"), F.col("weight").alias("w"))
    drawn = _draws(df.sparkSession, n, n_trees, seed).repartition("pos").groupBy("pos", "tree_id").agg(F.count(F.lit(1)).alias("weight"))
    trees = drawn.groupBy("pos").agg(F.collect_list(tree).alias("trees"))
    return ordered_positions(df, id_col, n_rows=n).join(trees, "pos").drop("pos")


def hash_sample(
    df: DataFrame, k: int, seed: int, purpose: str = "sample", id_col: str = "id"
) -> DataFrame:
    """The min(k, n) rows with the smallest (H(seed, purpose, id), id): a top-k
    that Spark evaluates as per-partition top-k plus a bounded merge."""
    return (
        df.withColumn("_h", row_hash(seed, purpose, id_col))
        .orderBy("_h", id_col)
        .limit(k)
        .drop("_h")
    )
