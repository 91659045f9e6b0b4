"""Level-wise distributed growth of exact CART trees, many trees per pass.

Each row belongs to one tree or to many (folds, curve points, forest members), with a
weight in each: a bootstrap count, 1 for a plain row, or 0 for a row that is only
to be scored. It is stored once, with arrays of its trees and of the nodes
it has reached (``membership``). At each level one pass over the rows sums every node's
statistics within the tasks (``node_sums``), one split search (``splits.best_of_sums``) gives every node's best split, and
one pass over the rows, which shuffles nothing, moves them to the children. All trees of a job share these
passes, so five folds or two hundred forest members cost the same number of jobs as
one tree.

The rows are written to the shared checkpoint folder after each level, in place of the level before, which bounds
the lineage and lets the job survive lost executors. Entries of weight 0 travel with the
others, so validation rows come out scored by the finished trees with no separate pass.

Once a node holds at most ``local_rows`` rows, and at most half of its tree's
rows, its rows leave the level-wise loop and its whole subtree is grown
in one pandas task (``local_tree``), with the same rules. The root level
therefore always grows distributed, and no task receives a tree's whole
input. All such subtrees, from every level and
every tree, are grown in a single ``applyInPandas`` pass at the end, so deep
trees cost a few jobs instead of a few jobs per level, while no task ever
holds more than ``local_rows`` weighted rows of one node.

Where the depth is limited, node ids are heap numbers: the root is 1 and node k has
children 2k and 2k+1, so the path to any node is implicit in its id. Trees without a
limit (or with one beyond the 62 levels that fit a number) have running ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevkit import FEATURES
from sevkit.operators import local_tree, membership
from sevkit.operators.node_sums import WHOLE, NodeSums
from sevkit.operators.splits import EPS_ENTROPY, SplitSpec, best_of_sums, draw_features, value_edges_for
from sevkit.session import release_rows, ship_package
from sevkit.session import stored_rows as cut_lineage

MAX_HEAP_DEPTH = 62
MAX_CLASSES = 10_000
LOCAL_ROWS = 100_000
LOCAL_SHARE = 0.5

#: Training rows, each counted once for every tree, from which values are searched by buckets, and the number of buckets.
BUCKETED_ROWS, BUCKETS = 200_000, 256

#: Trees up to this depth grow level by level to the end if more rows than this train them, each counted once for every tree.
SHALLOW_DEPTH, SHALLOW_ENTRIES = 12, 4_000_000

#: Nodes up to which the node table is sent to the rows, instead of both being shuffled.
SENT_NODES = 500_000


def distinct_classes(df: DataFrame, label: str) -> list:
    """The sorted distinct class values (a checked, small set)."""
    found = df.select(label).distinct().limit(MAX_CLASSES + 1).collect()
    if len(found) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label!r}")
    return sorted(r[label] for r in found)


@dataclass(frozen=True)
class TreeConfig:
    """Stop and split rules of a CART fit."""

    task: str = "regression"  # or "classification"
    criterion: str = "variance"  # "variance" for regression; "gini" or "entropy"
    max_depth: int | None = 3
    min_split: int = 2
    min_leaf: int = 1
    features: tuple[str, ...] = FEATURES
    features_per_node: int | None = None
    feature_seed: int = 0
    threshold: str = "observed"
    min_weighted_decrease: float = 0.0
    digits: int = 9


@dataclass
class GrownTrees:
    """The node table and the leaf reached by every input row."""

    nodes: DataFrame  # key, node_id, depth, feature, threshold, left_id, right_id, n, weight, impurity, gain, prediction, class_weights
    leaves: DataFrame  # key, id, w, target (the row's true value or class), node_id
    classes: list = field(default_factory=list)

    def scored(self) -> DataFrame:
        """Every input row with its leaf's prediction and depth."""
        return self.with_answers(self.nodes.select("key", "node_id", "prediction", "depth"))

    def with_answers(self, answers: DataFrame) -> DataFrame:
        """Every input row with the row of ``answers`` (key, node_id, ...) for its leaf."""
        answers = cut_lineage(answers)
        return self.leaves.join(F.broadcast(answers) if answers.count() <= SENT_NODES else answers, ["key", "node_id"])


def _feature_name(features: Sequence[str], fpos: Column) -> Column:
    out = F.lit(None).cast("string")
    for i, f in reversed(list(enumerate(features))):
        out = F.when(fpos == F.lit(i), F.lit(f)).otherwise(out)
    return out


def _majority(k: int, classes: Sequence[int]) -> Column:
    """Most frequent class, ties to the smallest (classes are sorted)."""
    best = F.array_max(
        F.array(*[F.struct(F.col(f"_c{i}").alias("n"), F.lit(-i).alias("neg_i")) for i in range(k)])
    )
    cls = F.array(*[F.lit(c) for c in classes])
    return F.element_at(cls, 1 - best["neg_i"]).cast("double")


def grow(
    rows: DataFrame,
    config: TreeConfig,
    target: str = "severity",
    label: str = "label",
    key: str = "key",
    id_col: str = "id",
    weight: str = "w",
    value_buckets: bool | None = None,
    local_rows: int | None = LOCAL_ROWS,
    count: str | None = None,
    training_leaves: bool = True,
) -> GrownTrees:
    """Grow one tree per distinct ``key`` over ``rows`` (key, id, features,
    target or label, w). Returns the node table and every row's leaf.

    Rows that belong to several trees stand once, with an array ``trees`` of (key, w)
    instead of the columns ``key`` and ``w`` (and in it the field ``count``, if that is given).

    ``weight`` drives impurities, predictions and gains; ``count`` (default: the
    weight, as for bootstrap draw counts) is what the minimum-row rules count,
    so class weights can reweight a fit without changing its row minimums.

    Nodes with at most ``local_rows`` rows and at most half of their tree's
    rows are finished in one task each (None or 0 keeps every level
    distributed). Configurations with
    ``features_per_node`` below the feature count draw the features of a node
    with the same seeded hash in both places.

    Without ``training_leaves``, the leaves are given for the rows of weight 0 only, as forests need them."""
    features = list(config.features)
    regression = config.task == "regression"
    y_col = target if regression else label
    trees = F.col("trees") if "trees" in rows.columns else F.array(F.struct(
        F.col(key).alias("key"), F.col(weight).alias("w"), F.col(count or weight).alias("_count")))
    own_count = (count or "w") if "trees" in rows.columns else "_count"
    base = rows.select(
        F.col(id_col).alias("id"),
        *[F.col(f).cast("double").alias(f) for f in features],
        F.col(y_col).alias("_yraw"),
        trees.alias("trees"),
        membership.trained(trees).alias("_trained"),
    )
    base = membership.pack(base, F.col("trees"), own_count)
    # The input's own lineage (splits, folds, bootstrap draws) runs once: the
    # summaries below and the first level read the materialised rows.
    base = stored = cut_lineage(base)
    weighted = base.filter("_trained > 0")
    sizes = weighted.agg(F.count("*"), F.sum("_trained")).first()
    n_rows, n_entries = sizes[0], sizes[1] or 0
    if regression:
        center = float(weighted.agg(F.avg("_yraw")).first()[0] or 0.0)
        classes: list = []
        base = base.withColumn("y", F.col("_yraw").cast("double") - F.lit(center))
    else:
        center = 0.0
        classes = distinct_classes(weighted, "_yraw") or [0]  # without rows, the tables just need a shape
        base = base.withColumn("label", F.col("_yraw").cast("int"))
    base = base.withColumn("target", F.col("_yraw").cast("double")).drop("_yraw", "_trained")
    k = len(classes)
    edges = None
    if value_buckets is None or value_buckets:
        least = BUCKETS if value_buckets is None and n_entries >= BUCKETED_ROWS else 1
        edges = value_edges_for(weighted, features, n_rows, 1 << 20 if value_buckets is None else 1 << 8, least)
    spec = SplitSpec(
        task=config.task,
        criterion=config.criterion,
        min_leaf=config.min_leaf,
        threshold=config.threshold,
        digits=config.digits,
        features_per_node=config.features_per_node,
        feature_seed=config.feature_seed,
    )

    draws = config.features_per_node is not None and config.features_per_node < len(features)
    key_fmt = {"int": "<i", "bigint": "<q"}.get(base.schema["key"].dataType.elementType.simpleString())
    local = bool(local_rows) and (not draws or key_fmt is not None)
    if config.max_depth is not None and config.max_depth <= SHALLOW_DEPTH and n_entries > SHALLOW_ENTRIES:
        local = False  # a few more passes that shuffle sums cost less than one that shuffles a row for each tree
    draw = {"m": config.features_per_node, "seed": config.feature_seed, "key_fmt": key_fmt} if draws else None
    heap = config.max_depth is not None and config.max_depth <= MAX_HEAP_DEPTH
    next_id, width = 2, 1  # running ids: the next free one, and the most nodes a tree has on this level
    packed, roots = base, None
    node_pieces: list[DataFrame] = []
    depth = 0
    while True:
        may_split = config.max_depth is None or depth < config.max_depth
        sums = NodeSums(packed, features, "y" if regression else "label", classes, edges)
        ranges = sums.by_range(may_split and edges is not None)
        if may_split and edges:
            ranges = cut_lineage(ranges)
        stats = ranges.where(F.col("fpos") == WHOLE).drop("fpos", "_b", "_bmin").withColumnsRenamed({"_k": "_cnt", "_ylo": "_lo", "_yhi": "_hi"})
        if depth == 0:
            stats = stats.withColumns({"_root_n": F.col("_n"), "_root_c": F.col("_cnt")})
        else:
            stats = stats.join(roots, "key")

        if may_split:
            may_use = F.lit(True)
            if draws:
                may_use = F.element_at(F.array(*draw_features(["key", "node"], len(features), config.features_per_node, config.feature_seed)), F.greatest("fpos", F.lit(0)) + 1)
            by_range = ranges.where(F.col("fpos") != WHOLE).where(may_use) if edges else None
            best = best_of_sums(by_range, lambda wanted: sums.by_value(wanted).where(may_use), ["key", "node"], spec, k)
            nodes = stats.join(best, ["key", "node"], "left")
        else:
            nodes = stats.select(
                "*",
                *[F.lit(None).cast(t).alias(c) for c, t in (
                    ("fpos", "int"), ("threshold", "double"), ("value", "double"), ("left_rows", "bigint"),
                    ("right_rows", "bigint"), ("gain", "double"), ("gain_r", "double"))],
            )
        n = F.col("_n").cast("double")
        if regression:
            impurity = F.greatest(F.lit(0.0), F.col("_ss") / n - (F.col("_s") / n) * (F.col("_s") / n))
            prediction = F.col("_s") / n + F.lit(center)
            constant = F.col("_lo") == F.col("_hi")
            class_weights = F.lit(None).cast("array<double>")
        else:
            if config.criterion == "entropy":
                impurity = F.lit(0.0)
                for i in range(k):
                    p = F.col(f"_c{i}") / n
                    impurity = impurity - F.when(F.col(f"_c{i}") > 0, p * F.log2(p + F.lit(EPS_ENTROPY))).otherwise(0.0)
            else:
                impurity = F.lit(1.0)
                for i in range(k):
                    p = F.col(f"_c{i}") / n
                    impurity = impurity - p * p
            prediction = _majority(k, classes)
            present = F.lit(0)
            for i in range(k):
                present = present + (F.col(f"_c{i}") > 0).cast("int")
            constant = present <= 1
            class_weights = F.array(*[F.col(f"_c{i}").cast("double") for i in range(k)])
        if heap:
            left_id = F.col("node") * 2
        else:
            # One row per node of this level, which holds only nodes too big for a task.
            place = F.row_number().over(Window.partitionBy("key").orderBy("node"))
            left_id = (F.lit(next_id) + 2 * (place - 1)).cast("long")
        splits_here = (
            F.lit(may_split)
            & (F.col("_cnt") >= F.lit(config.min_split))
            & ~constant
            & F.col("gain_r").isNotNull()
            & ((F.col("_n") / F.col("_root_n")) * F.col("gain") >= F.lit(config.min_weighted_decrease))
        )
        record = nodes.withColumn("_left", left_id).select(
            "key",
            F.col("node").alias("node_id"),
            F.lit(depth).cast("int").alias("depth"),
            F.when(splits_here, _feature_name(features, F.col("fpos"))).alias("feature"),
            F.when(splits_here, F.col("fpos")).alias("fpos"),
            F.when(splits_here, F.col("threshold")).alias("threshold"),
            F.when(splits_here, F.col("_left")).alias("left_id"),
            F.when(splits_here, F.col("_left") + 1).alias("right_id"),
            F.col("_cnt").cast("bigint").alias("n"),
            n.alias("weight"),
            impurity.alias("impurity"),
            F.when(splits_here, F.col("gain")).alias("gain"),
            prediction.alias("prediction"),
            class_weights.alias("class_weights"),
            F.when(splits_here, F.col("left_rows")).alias("_lrows"),
            F.when(splits_here, F.col("right_rows")).alias("_rrows"),
            "_root_n", "_root_c",
        )
        level = cut_lineage(record)
        node_pieces.append(level.drop("fpos", "_lrows", "_rrows", "_root_n", "_root_c"))
        if depth == 0:
            roots = level.select("key", "_root_n", "_root_c")  # one row per tree
        splits = level.filter(F.col("fpos").isNotNull()).select(
            "key", F.col("node_id").alias("node"), "fpos", "threshold", F.col("left_id").alias("left"),
            F.col("_lrows").alias("lrows"), F.col("_rrows").alias("rrows"), F.col("_root_c").alias("root_c"),
        )
        # A child small in absolute terms and next to its tree's whole input is finished in
        # a task, so no task ever receives a tree's full training set.
        # Children at the depth limit are leaves, which need no task.
        most = (local_rows or 0) if local and depth + 1 != config.max_depth else -1
        large = lambda child: ((F.col(child) > most) | (F.col(child) > F.col("root_c") * LOCAL_SHARE)).cast("int")
        n_split, n_large = splits.agg(F.count("*"), F.sum(large("lrows") + large("rrows"))).first()
        packed = cut_lineage(membership.route(packed, splits, n_split, features, depth, most, LOCAL_SHARE))
        release_rows(stored)  # the level before
        stored = packed
        if not n_large:
            break
        next_id, width = next_id + 2 * width, 2 * n_split
        depth += 1

    leaves_all = membership.unpacked(packed, membership.LEAF, ["id", "target"], held_out=not training_leaves).select(
        "key", "id", "w", "target", F.col("node").alias("node_id"))
    if local:
        own = ["id", *features, "y" if regression else "label", "target"]
        rest = membership.unpacked(packed, membership.LOCAL, own).join(F.broadcast(roots.select("key", F.col("_root_n").alias("root_n"))), "key")
        finished = _finish_locally(rest, config, features, regression, classes, center, draw, heap, training_leaves)
        node_pieces.append(finished.filter(F.col("kind") == "node"))
        leaves_all = leaves_all.unionByName(finished.filter(F.col("kind") == "leaf").select("key", "id", "w", "target", "node_id"))
    node_cols = ["key", "node_id", "depth", "feature", "threshold", "left_id", "right_id", "n", "weight",
                 "impurity", "gain", "prediction", "class_weights"]
    nodes_all = node_pieces[0].select(*node_cols)
    for p in node_pieces[1:]:
        nodes_all = nodes_all.unionByName(p.select(*node_cols))
    return GrownTrees(nodes=nodes_all, leaves=leaves_all, classes=classes)


def _finish_locally(rows: DataFrame, config: TreeConfig, features, regression: bool, classes, center: float,
                    draw: dict | None, heap: bool, training_leaves: bool = True) -> DataFrame:
    """Grow every small subtree in one pass: one pandas group per (key, node)."""
    rows = rows.select("key", "node", "depth", "root_n", "id", *features, *(["y"] if regression else ["label"]), "target", "w", "c")
    schema, columns = local_tree.subtree_schema(
        rows.schema["key"].dataType.simpleString(), rows.schema["id"].dataType.simpleString()
    )
    params = {
        "features": list(features), "regression": regression, "classes": list(classes),
        "criterion": config.criterion, "max_depth": config.max_depth, "min_split": config.min_split,
        "min_leaf": config.min_leaf, "digits": config.digits, "threshold": config.threshold,
        "min_weighted_decrease": config.min_weighted_decrease, "center": center,
        "heap": heap, "columns": columns, "draw": draw, "training_leaves": training_leaves,
    }

    def run(pdf):
        from sevkit.operators.local_tree import grow_subtrees

        return grow_subtrees(pdf, params)

    ship_package(rows.sparkSession)
    return cut_lineage(rows.groupBy("key", "node").applyInPandas(run, schema))
