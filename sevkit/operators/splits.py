"""Exact best-split search, for many nodes of many trees in one job.

For every group (e.g. tree and node), every candidate feature and every
distinct observed value v, the split "feature <= v" is scored from prefix sums
of the per-value statistics: row weight and target sum (regression) or
per-class weight (classification). Rows are aggregated to distinct values
first (with map-side combine), so the window runs over distinct values, never
over raw rows.

A group whose feature has very many distinct values would put them all in one
window partition. With ``value_edges`` the value range of each feature is cut
at global quantile edges, and each bucket is summed first. The splits between buckets
give a gain that the best split reaches at least; the sums of a bucket bound the gain of
every split inside it. Only buckets that may hold the best split are
then searched value by value, so few rows are shuffled. Prefix sums are taken within each (group,
feature, bucket) and offset by the totals of the buckets before it, so no task
holds more than one bucket of one group. The result is identical.

Gains are compared after rounding (default 9 decimals, halves up; ``gain_r`` counts units of the last one): the highest wins, ties
go to the earlier feature, then to the smaller threshold. Only positive rounded
gains are accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevkit.operators.ranking import bucketize, quantile_edges
from sevkit.session import cut_lineage

EPS_ENTROPY = 1e-10

#: Classes up to which gains inside a bucket are bounded: 2 ** classes cases are tried.
BOUNDED_CLASSES = 6

#: Buckets up to which those left to search are sent to all tasks, so that other rows are dropped before the shuffle.
SENT_BUCKETS = 500_000


@dataclass(frozen=True)
class SplitSpec:
    """What to search for: the task, the impurity and the side constraints."""

    task: str = "regression"  # or "classification"
    criterion: str = "variance"  # "variance", "gini" or "entropy"
    min_leaf: int = 1
    threshold: str = "observed"  # or "midpoint"
    digits: int = 9
    features_per_node: int | None = None
    feature_seed: int = 0


def draw_features(keys: Sequence[str], n_features: int, m: int, seed: int) -> list[Column]:
    """Per group, a seeded draw of m of the n features (redrawn for every group):
    feature i is drawn when fewer than m features hash lower than it."""
    hashes = [F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.lit(i)) for i in range(n_features)]
    drawn = []
    for i in range(n_features):
        below = F.lit(0)
        for j in range(n_features):
            if j == i:
                continue
            lower = (hashes[j] < hashes[i]) | ((hashes[j] == hashes[i]) & F.lit(j < i))
            below = below + lower.cast("int")
        drawn.append(below < F.lit(m))
    return drawn


def class_sums(classes: Sequence[int], label: str, weight: str) -> list[Column]:
    return [
        F.sum(F.when(F.col(label) == F.lit(c), F.col(weight)).otherwise(F.lit(0))).alias(f"_c{k}")
        for k, c in enumerate(classes)
    ]


def gini_sum_sq(prefix: str, k: int, n: Column) -> Column:
    total = F.lit(0.0)
    for i in range(k):
        c = F.col(f"{prefix}{i}").cast("double")
        total = total + c * c
    return total / n


def entropy_of(prefix: str, k: int, n: Column) -> Column:
    total = F.lit(0.0)
    for i in range(k):
        p = F.col(f"{prefix}{i}").cast("double") / n
        total = total - F.when(F.col(f"{prefix}{i}") > 0, p * F.log2(p + F.lit(EPS_ENTROPY))).otherwise(F.lit(0.0))
    return total


def _split_gain(left: dict[str, Column], total: dict[str, Column], spec: SplitSpec, k: int) -> Column:
    """Gain of the split with the sums ``left`` of ``total``: _n, and _s or the classes _c0, _c1, ... An empty side adds nothing."""
    share = lambda n, value: F.when(n > 0, value).otherwise(F.lit(0.0))
    names = ["_s"] if spec.task == "regression" else [f"_c{i}" for i in range(k)]
    right = {c: total[c] - left[c] for c in ("_n", *names)}
    if spec.task != "regression" and spec.criterion == "entropy":
        def value(side):
            p = [F.greatest(side[c], F.lit(0.0)) / side["_n"] for c in names]
            return share(side["_n"], side["_n"] * sum((q * F.log2(q + F.lit(EPS_ENTROPY)) for q in p), F.lit(0.0)))
    else:
        def value(side):
            return share(side["_n"], sum((side[c] * side[c] for c in names), F.lit(0.0)) / side["_n"])
    return (value(left) + value(right) - value(total)) / total["_n"]


def _may_hold_best(offsets: DataFrame, keys: Sequence[str], spec: SplitSpec, k: int) -> DataFrame:
    """The buckets of ``offsets`` in which a split may gain as much as the best one of its group.

    The gain is convex in the sums of the left side, so inside a bucket it is at most what it is at a corner of their range:
    for classes, some classes wholly left and the others right; for a target, the lowest or highest values left."""
    names = ["_n", "_k", *(["_s"] if spec.task == "regression" else [f"_c{i}" for i in range(k)])]
    before, own, total = ({c: F.col(f"{side}{c}").cast("double") for c in names} for side in ("_o", "_p", "_t"))
    if spec.task == "regression":
        low, high = F.col("_ylo"), F.col("_yhi")
        spread = high - low
        inner = lambda part: F.when(spread > 0, part / spread).otherwise(F.lit(0.0))
        lowest, highest = inner(own["_n"] * high - own["_s"]), inner(own["_s"] - own["_n"] * low)
        parts = [(F.lit(0.0), F.lit(0.0)), (own["_n"], own["_s"]), (lowest, lowest * low), (highest, highest * high)]
        corners = [{"_n": n, "_s": s} for n, s in parts]
        scale = F.greatest(low * low, high * high)
    else:
        corners = []
        for chosen in range(1 << k):
            part = {f"_c{i}": own[f"_c{i}"] if chosen >> i & 1 else F.lit(0.0) for i in range(k)}
            corners.append({"_n": sum(part.values(), F.lit(0.0)), **part})
        scale = F.lit(1.0)
    most = F.greatest(*[_split_gain({c: before[c] + v for c, v in corner.items()}, total, spec, k) for corner in corners])
    left = {c: before[c] + own[c] for c in names}
    allowed = (left["_k"] >= spec.min_leaf) & (total["_k"] - left["_k"] >= spec.min_leaf) & F.col("_next_bucket_min").isNotNull()
    reached = F.max(F.when(allowed, _split_gain(left, total, spec, k))).over(Window.partitionBy(*keys))
    # Gains that round to the same value tie; the rest of the margin covers the rounding of the sums.
    margin = 2 * 10.0**-spec.digits + 1e-9 * F.abs("_reached") + 1e-11 * F.col("_scale")
    marked = offsets.withColumns({"_most": most, "_reached": reached, "_scale": scale})
    return marked.where(F.col("_reached").isNull() | (F.col("_most") >= F.col("_reached") - margin)).select(*offsets.columns)


def best_splits(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    spec: SplitSpec,
    target: str = "y",
    label: str = "label",
    weight: str = "w",
    classes: Sequence[int] = (),
    value_edges: dict[str, list[float]] | None = None,
    count: str | None = None,
) -> DataFrame:
    """Best split per group of ``keys``: columns keys..., fpos, threshold, value,
    left_rows, right_rows, gain, gain_r. Rows need positive ``weight``; for
    regression ``target`` should be centred near 0 for precision. Side minimums
    and row counts use ``count`` (default: the weight)."""
    keys = list(keys)
    regression = spec.task == "regression"
    k = len(classes)
    use_buckets = bool(value_edges) and any(value_edges.get(f) for f in features)
    staged = rows
    if use_buckets:
        staged = with_buckets(staged, features, value_edges)
    drawn = (
        draw_features(keys, len(features), spec.features_per_node, spec.feature_seed)
        if spec.features_per_node is not None and spec.features_per_node < len(features)
        else [F.lit(True)] * len(features)
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(i).alias("f"),
                F.col(f).cast("double").alias("v"),
                (F.col(f"_b{i}") if use_buckets else F.lit(0)).alias("b"),
                drawn[i].alias("ok"),
            )
            for i, f in enumerate(features)
        ]
    )
    carried = [F.col(target).alias("_y")] if regression else [F.col(label).alias("_l")]
    exploded = staged.select(*keys, F.col(weight).alias("_w"), F.col(count or weight).alias("_c"), *carried,
                             F.explode(pairs).alias("_fv")).where("_fv.ok")
    exploded = exploded.select(*keys, "_w", "_c", *(["_y"] if regression else ["_l"]), F.col("_fv.f").alias("fpos"),
                               F.col("_fv.v").alias("value"), F.col("_fv.b").alias("_b"))
    if regression:
        stat_aggs = [F.sum("_w").alias("_n"), F.sum("_c").alias("_k"), F.sum(F.col("_w") * F.col("_y")).alias("_s")]
    else:
        stat_aggs = [F.sum("_w").alias("_n"), F.sum("_c").alias("_k"), *class_sums(classes, "_l", "_w")]
    group = [*keys, "fpos"]
    extremes = [F.min("_y").alias("_ylo"), F.max("_y").alias("_yhi")] if regression else []
    per_bucket = exploded.groupBy(*group, "_b").agg(*stat_aggs, F.min("value").alias("_bmin"), *extremes) if use_buckets else None

    def per_value(wanted: DataFrame | None) -> DataFrame:
        searched = exploded if wanted is None else exploded.join(F.broadcast(wanted), [*group, "_b"], "left_semi")
        return searched.groupBy(*group, "_b", "value").agg(*stat_aggs)

    return best_of_sums(per_bucket, per_value, keys, spec, k)


def best_of_sums(per_bucket: DataFrame | None, sums: Callable[[DataFrame | None], DataFrame], keys: Sequence[str], spec: SplitSpec, k: int) -> DataFrame:
    """The result of ``best_splits`` from sums of the rows.

    ``sums`` gives those of each value (keys, fpos, _b, value, _n, _k and _s or the ``k`` classes _c0, _c1, ...), for the buckets it is
    given or for all. ``per_bucket`` has the same for each bucket, with its smallest value and the extremes of the target; None: no buckets."""
    regression, use_buckets = spec.task == "regression", per_bucket is not None
    stat_cols = ["_n", "_k", *(["_s"] if regression else [f"_c{i}" for i in range(k)])]
    group, wanted = [*keys, "fpos"], None
    if use_buckets:
        before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*group)
        nxt = Window.partitionBy(*group).orderBy("_b")
        offsets = per_bucket.select(
            *group,
            "_b",
            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_o{c}") for c in stat_cols],
            *[F.sum(c).over(whole).alias(f"_t{c}") for c in stat_cols],
            *[F.col(c).alias(f"_p{c}") for c in stat_cols],
            *(["_ylo", "_yhi"] if regression else []),
            F.lead("_bmin").over(nxt).alias("_next_bucket_min"),
        )
        if regression or k <= BOUNDED_CLASSES:
            offsets = cut_lineage(_may_hold_best(offsets, keys, spec, k))
            if offsets.count() <= SENT_BUCKETS:
                wanted = offsets.select(*group, "_b")
    per_value = sums(wanted)

    if use_buckets:
        joined = per_value.join(offsets, [*group, "_b"])
        running = Window.partitionBy(*group, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        order = Window.partitionBy(*group, "_b").orderBy("value")
        prefixed = joined.select(
            *group,
            "value",
            *[(F.col(f"_o{c}") + F.sum(c).over(running)).alias(f"_l{c}") for c in stat_cols],
            *[F.col(f"_t{c}").alias(f"_t{c}") for c in stat_cols],
            F.coalesce(F.lead("value").over(order), F.col("_next_bucket_min")).alias("_next"),
        )
    else:
        running = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        whole = Window.partitionBy(*group)
        order = Window.partitionBy(*group).orderBy("value")
        prefixed = per_value.select(
            *group,
            "value",
            *[F.sum(c).over(running).alias(f"_l{c}") for c in stat_cols],
            *[F.sum(c).over(whole).alias(f"_t{c}") for c in stat_cols],
            F.lead("value").over(order).alias("_next"),
        )

    ln, tn = F.col("_l_n").cast("double"), F.col("_t_n").cast("double")
    rn = tn - ln
    if regression:
        ls, ts = F.col("_l_s"), F.col("_t_s")
        rs = ts - ls
        gain = (ls * ls / ln + rs * rs / rn - ts * ts / tn) / tn
    else:
        right = prefixed
        for i in range(k):
            right = right.withColumn(f"_r_c{i}", F.col(f"_t_c{i}") - F.col(f"_l_c{i}"))
        prefixed = right
        if spec.criterion == "entropy":
            gain = entropy_of("_t_c", k, tn) - ln / tn * entropy_of("_l_c", k, ln) - rn / tn * entropy_of("_r_c", k, rn)
        else:
            gain = (gini_sum_sq("_l_c", k, ln) + gini_sum_sq("_r_c", k, rn) - gini_sum_sq("_t_c", k, tn)) / tn
    lk, rk = F.col("_l_k"), F.col("_t_k") - F.col("_l_k")
    valid = (lk >= F.lit(spec.min_leaf)) & (rk >= F.lit(spec.min_leaf))
    thr = F.col("value") if spec.threshold == "observed" else (F.col("value") + F.col("_next")) / 2
    scored = prefixed.filter(valid).select(
        *group,
        "value",
        thr.alias("threshold"),
        lk.cast("bigint").alias("left_rows"),
        rk.cast("bigint").alias("right_rows"),
        gain.alias("gain"),
    ).withColumn("gain_r", F.floor(F.col("gain") * F.lit(10.0**spec.digits) + 0.5)).filter(F.col("gain_r") > 0)
    best = scored.groupBy(*keys).agg(
        F.min(
            F.struct(
                (-F.col("gain_r")).alias("_neg"),
                F.col("fpos"),
                F.col("value"),
                F.col("threshold"),
                F.col("gain"),
                F.col("gain_r"),
                F.col("left_rows"),
                F.col("right_rows"),
            )
        ).alias("_b")
    )
    return best.select(
        *keys,
        *[F.col(f"_b.{c}").alias(c) for c in ("fpos", "threshold", "value", "left_rows", "right_rows", "gain", "gain_r")],
    )


def with_buckets(rows: DataFrame, features: Sequence[str], value_edges: dict[str, list[float]]) -> DataFrame:
    """``rows`` with the bucket of each feature's value in ``_b0``, ``_b1``, ..., unless they have them."""
    for i, f in enumerate(features):
        if f"_b{i}" not in rows.columns:
            rows = bucketize(rows, f, value_edges.get(f, []), f"_b{i}")
    return rows


def value_edges_for(
    rows: DataFrame, features: Sequence[str], n_rows: int, rows_per_bucket: int = 1 << 20, least: int = 1
) -> dict[str, list[float]] | None:
    """Global quantile edges per feature, for at least ``least`` buckets, when the data is large
    enough that one window partition per (group, feature) would be too big; None otherwise."""
    n_buckets = min(4096, max(least, n_rows // rows_per_bucket))
    if n_buckets < 2:
        return None
    return {f: quantile_edges(rows, f, n_buckets) for f in features}
