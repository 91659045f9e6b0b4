"""Impurities and leaf values per group, as one aggregation job.

For every group of ``keys``: row count, target mean and population variance (0
for an empty target), Gini impurity 1 - sum p_c^2 and entropy
-sum p_c log2(p_c + 1e-10) over the classes present, and the majority class
(ties to the smallest). Class shares come from a (keys, class) count table, so a
group with many rows never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevkit import LABEL, TARGET

EPS_ENTROPY = 1e-10


def group_impurities(
    df: DataFrame, keys: Sequence[str], target: str | None = TARGET, label: str | None = LABEL
) -> DataFrame:
    """keys..., rows, mean, variance (regression target), gini, entropy and
    majority (class label) per group; pass None to skip the target or the label."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("rows")]
    if target:
        aggs += [F.avg(target).alias("mean"), F.coalesce(F.var_pop(target), F.lit(0.0)).alias("variance")]
    out = df.groupBy(*keys).agg(*aggs)
    if not label:
        return out
    per_class = df.groupBy(*keys, F.col(label).alias("_c")).agg(F.count(F.lit(1)).alias("_k"))
    totals = per_class.groupBy(*keys).agg(F.sum("_k").alias("_n"))
    shares = per_class.join(totals, keys).withColumn("_p", F.col("_k") / F.col("_n"))
    mix = shares.groupBy(*keys).agg(
        (1 - F.sum(F.col("_p") * F.col("_p"))).alias("gini"),
        (-F.sum(F.col("_p") * F.log2(F.col("_p") + F.lit(EPS_ENTROPY)))).alias("entropy"),
        F.min(F.struct((-F.col("_k")).alias("_negk"), F.col("_c").alias("_cls")))["_cls"].alias("majority"),
    )
    return out.join(mix, keys, "left") if keys else out.crossJoin(mix)
