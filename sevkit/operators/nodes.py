"""The node table: one model format for every tree and forest.

Columns: model_name, tree_id, node_id, depth, feature, threshold, left_id,
right_id, n, weight, impurity, gain, prediction, class_weights. A row with a
null feature is a leaf; rows go left when value <= threshold, right otherwise
or when the value is null.

Scoring compiles each tree into one nested CASE expression (the model is
small and its size is checked), so rows are scored in a single narrow,
code-generated projection with no shuffle. Structure checks, importances and
statistics are DataFrame jobs over the node table itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevkit import FEATURES

MAX_COMPILED_NODES = 8191
NODE_KEYS = ("model_name", "tree_id", "node_id")


def model_nodes(nodes: DataFrame, model_name: str, tree_id: int | None = None) -> DataFrame:
    """The rows of one stored model (or one tree of it); copies collapse."""
    out = nodes.filter(F.col("model_name") == model_name)
    if tree_id is not None:
        out = out.filter(F.col("tree_id") == tree_id)
    return out.dropDuplicates(list(NODE_KEYS))


def compiles(nodes: DataFrame) -> bool:
    """Whether the nodes are few enough to compile into an expression."""
    return nodes.limit(MAX_COMPILED_NODES + 1).count() <= MAX_COMPILED_NODES


def collect_trees(nodes: DataFrame, max_nodes: int = MAX_COMPILED_NODES) -> dict[int, dict[int, dict]]:
    """Bring a model's nodes to the driver as {tree_id: {node_id: row}}.

    Only used for models whose node count is checked to be small; ``forest_scoring``
    scores with larger ones."""
    rows = nodes.select(
        "tree_id", "node_id", "feature", "threshold", "left_id", "right_id", "prediction"
    ).limit(max_nodes + 1).collect()
    if len(rows) > max_nodes:
        raise ValueError(
            f"model has more than {max_nodes} nodes; too large to compile into an expression"
        )
    trees: dict[int, dict[int, dict]] = {}
    for r in rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
    return trees


def _walk(tree: dict[int, dict], node_id, leaf, split, missing, depth: int = 0):
    node = tree.get(node_id) if node_id is not None else None
    if node is None:
        # A child the table does not hold (a broken model): no answer for the row.
        return missing()
    if node["feature"] is None or depth > 4096:
        return leaf(node)
    left = _walk(tree, node["left_id"], leaf, split, missing, depth + 1)
    right = _walk(tree, node["right_id"], leaf, split, missing, depth + 1)
    return split(node, left, right)


def _num(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def _go_left(node: dict) -> Column:
    # A null threshold compares as null, which sends the row right.
    return F.col(node["feature"]) <= _num(node["threshold"])


def tree_prediction(tree: dict[int, dict], root: int = 0) -> Column:
    """Nested CASE giving the leaf prediction of a row (null values go right)."""
    return _walk(
        tree,
        root,
        lambda n: _num(n["prediction"]),
        lambda n, l, r: F.when(_go_left(n), l).otherwise(r),
        lambda: F.lit(None).cast("double"),
    )


def tree_leaf(tree: dict[int, dict], root: int = 0) -> Column:
    """Nested CASE giving the node_id of the leaf a row reaches."""
    return _walk(
        tree,
        root,
        lambda n: F.lit(int(n["node_id"])),
        lambda n, l, r: F.when(_go_left(n), l).otherwise(r),
        lambda: F.lit(None).cast("bigint"),
    )


def tree_path(tree: dict[int, dict], root: int = 0) -> Column:
    """Nested CASE giving the array of node_ids on a row's path, root first."""
    return _walk(
        tree,
        root,
        lambda n: F.array(F.lit(int(n["node_id"]))),
        lambda n, l, r: F.concat(F.array(F.lit(int(n["node_id"]))), F.when(_go_left(n), l).otherwise(r)),
        lambda: F.array().cast("array<bigint>"),
    )


def root_of(tree: dict[int, dict]) -> int:
    """The root: node 0 when present, else the node no other node points to."""
    if 0 in tree:
        return 0
    children = {n["left_id"] for n in tree.values()} | {n["right_id"] for n in tree.values()}
    roots = [k for k in tree if k not in children]
    return min(roots)


def forest_mean(trees: dict[int, dict[int, dict]]) -> tuple[Column, int]:
    """Unweighted mean of the tree predictions (trees that give no answer, from a
    broken node table, are left out), and the number of trees."""
    preds = F.filter(F.array(*[tree_prediction(t, root_of(t)) for _, t in sorted(trees.items())]),
                     lambda p: p.isNotNull())
    total = F.aggregate(preds, F.lit(0.0), lambda acc, p: acc + p)
    return F.when(F.size(preds) > 0, total / F.size(preds)), len(trees)


def hard_vote(votes: Column) -> Column:
    """Majority class of an array of votes in tree order: most votes wins, and a
    tie goes to the class whose first vote comes from the earliest tree.
    Returns struct(votes, class)."""
    scored = F.transform(
        votes,
        lambda v: F.struct(
            F.size(F.filter(votes, lambda x: x == v)).alias("votes"),
            (-F.array_position(votes, v)).alias("_first"),
            v.alias("cls"),
        ),
    )
    best = F.array_max(scored)
    return F.struct(best["votes"].cast("int").alias("votes"), best["cls"].alias("cls"))


def forest_vote(trees: dict[int, dict[int, dict]]) -> Column:
    votes = F.array(*[tree_prediction(t, root_of(t)).cast("int") for _, t in sorted(trees.items())])
    return hard_vote(F.filter(votes, lambda v: v.isNotNull()))


def importances(
    nodes: DataFrame, weighted: bool, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Per model and feature: raw = sum over internal nodes splitting on the feature
    of gain (times node weight when ``weighted``), normalised per model to sum to
    1 (all 0 when the model has no split). rank orders importance descending,
    ties by feature name. Features never used appear with importance 0."""
    internal = nodes.filter(F.col("feature").isNotNull())
    contrib = F.col("gain") * F.col("weight") if weighted else F.col("gain")
    raw = internal.groupBy("model_name", "feature").agg(F.sum(contrib).alias("_raw"))
    models = nodes.select("model_name").distinct()
    grid = models.select("model_name", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    joined = grid.join(raw, ["model_name", "feature"], "left").withColumn(
        "_raw", F.coalesce("_raw", F.lit(0.0))
    )
    # Windows over the per-model feature table (models x features rows).
    per_model = Window.partitionBy("model_name")
    total = F.sum("_raw").over(per_model)
    imp = F.when(total == 0, F.lit(0.0)).otherwise(F.col("_raw") / total)
    scored = joined.withColumn("importance", imp)
    order = Window.partitionBy("model_name").orderBy(F.desc("importance"), F.asc("feature"))
    return scored.select(
        "model_name", "feature", "importance", F.row_number().over(order).cast("int").alias("rank")
    )


def structure_check(nodes: DataFrame) -> DataFrame:
    """Per (model_name, tree_id): nodes, leaves, max_depth and problems, the number
    of nodes breaking a rule (plus 1 when node 0 is missing or not at depth 0).
    Rules: a leaf has null threshold, left_id, right_id and gain; an internal node
    has both children in the same tree, each one level deeper; every node other
    than 0 is the child of exactly one node."""
    n = nodes.dropDuplicates(list(NODE_KEYS)).withColumn("_is_leaf", F.col("feature").isNull())
    tree_keys = ["model_name", "tree_id"]
    refs = n.filter(~F.col("_is_leaf")).select(
        *tree_keys,
        F.col("node_id").alias("_parent"),
        F.col("depth").alias("_pdepth"),
        F.explode(F.array(F.col("left_id"), F.col("right_id"))).alias("_child"),
    )
    child_info = n.select(*tree_keys, F.col("node_id").alias("_child"), F.col("depth").alias("_cdepth"))
    ref_ok = refs.join(child_info, [*tree_keys, "_child"], "left").select(
        *tree_keys,
        "_parent",
        (F.col("_child").isNotNull() & F.col("_cdepth").isNotNull() & (F.col("_cdepth") == F.col("_pdepth") + 1)).alias("_ok"),
    )
    parent_ok = ref_ok.groupBy(*tree_keys, F.col("_parent").alias("node_id")).agg(
        F.min(F.col("_ok").cast("int")).alias("_children_ok"), F.count(F.lit(1)).alias("_refs")
    )
    parents_of = refs.filter(F.col("_child").isNotNull()).groupBy(*tree_keys, F.col("_child").alias("node_id")).agg(
        F.count(F.lit(1)).alias("_parents")
    )
    flagged = (
        n.join(parent_ok, [*tree_keys, "node_id"], "left")
        .join(parents_of, [*tree_keys, "node_id"], "left")
    )
    leaf_bad = F.col("_is_leaf") & (
        F.col("threshold").isNotNull() | F.col("left_id").isNotNull() | F.col("right_id").isNotNull() | F.col("gain").isNotNull()
    )
    internal_bad = ~F.col("_is_leaf") & (
        F.coalesce(F.col("_children_ok"), F.lit(0)).eqNullSafe(0) | (F.coalesce(F.col("_refs"), F.lit(0)) < 2)
    )
    orphan_bad = (F.col("node_id") != 0) & (F.coalesce(F.col("_parents"), F.lit(0)) != 1)
    bad = (leaf_bad | internal_bad | orphan_bad).cast("int")
    per_tree = flagged.groupBy(*tree_keys).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("_is_leaf"), F.lit(1))).alias("leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.sum(bad).alias("_bad"),
        F.max(F.when((F.col("node_id") == 0) & (F.col("depth") == 0), F.lit(1)).otherwise(F.lit(0))).alias("_root_ok"),
    )
    problems = (F.col("_bad") + (1 - F.col("_root_ok"))).cast("bigint")
    return per_tree.select(
        *tree_keys, "nodes", "leaves", "max_depth", problems.alias("problems"), (problems == 0).alias("valid")
    )


def node_statistics(
    rows: DataFrame, paths: Column, nodes: DataFrame, target: str = "severity", label: str = "label"
) -> DataFrame:
    """Per node of one tree: rows reaching it (a row counts at every node of its
    path), target mean and population variance, Gini and entropy of the class
    mix, and the majority class (ties to the smallest)."""
    walked = rows.select(F.explode(paths).alias("node_id"), F.col(target).alias("_y"), F.col(label).alias("_c"))
    per_class = walked.groupBy("node_id", "_c").agg(F.count(F.lit(1)).alias("_k"))
    per_node = walked.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_y").alias("severity_mean"),
        F.var_pop("_y").alias("severity_var"),
    )
    totals = per_class.groupBy("node_id").agg(F.sum("_k").alias("_n"))
    mix = per_class.join(totals, "node_id").withColumn("_p", F.col("_k") / F.col("_n"))
    impurity = mix.groupBy("node_id").agg(
        (1 - F.sum(F.col("_p") * F.col("_p"))).alias("gini"),
        (-F.sum(F.col("_p") * F.log2(F.col("_p") + F.lit(1e-10)))).alias("entropy"),
        F.min(F.struct((-F.col("_k")).alias("_negk"), F.col("_c").alias("_cls")))["_cls"].alias("majority_label"),
    )
    shape = nodes.select("model_name", "node_id", "depth")
    out = shape.join(per_node, "node_id", "left").join(impurity, "node_id", "left")
    return out.select(
        "model_name",
        "node_id",
        F.col("depth").cast("int").alias("depth"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "severity_mean",
        F.coalesce("severity_var", F.lit(0.0)).alias("severity_var"),
        F.coalesce("gini", F.lit(0.0)).alias("gini"),
        F.coalesce("entropy", F.lit(0.0)).alias("entropy"),
        F.col("majority_label").cast("int").alias("majority_label"),
    )


def cost_complexity_prune(tree: pd.DataFrame, alpha: float, digits: int | None = None) -> pd.DataFrame:
    """Weakest-link pruning of one tree (a pandas frame of its nodes).

    R(t) = impurity(t) * weight(t) / weight(root). While some internal node t has
    g(t) = (R(t) - sum of R over its leaves) / (leaves - 1) <= alpha, the one with
    the smallest g (ties to the smallest node_id) becomes a leaf. ``digits`` rounds g first. Returns the
    remaining nodes with ``is_leaf``. A child that the tree lacks counts for nothing,
    and a node left with a single leaf is not pruned. Runs per tree on an executor."""
    by_id = {int(r.node_id): r for r in tree.itertuples(index=False)}
    root = 0 if 0 in by_id else min(by_id)
    w_root = float(by_id[root].weight) or 1.0
    risk = {k: float(r.impurity) * float(r.weight) / w_root for k, r in by_id.items()}
    children = {
        k: [int(c) for c in (r.left_id, r.right_id) if not pd.isna(c) and int(c) in by_id]
        for k, r in by_id.items()
        if r.feature is not None and not pd.isna(r.feature)
    }
    children = {k: c for k, c in children.items() if c}
    parent = {c: k for k, below in children.items() for c in below}
    order = [root]  # parents before children
    for k in order:
        order += children.get(k, [])
    below = {k: (risk[k], 1) for k in order}  # risk and number of the leaves under each node
    link: dict[int, float] = {}

    def update(k: int) -> None:
        below[k] = tuple(map(sum, zip(*(below[c] for c in children[k]))))
        leaf_risk, leaves = below[k]
        link.pop(k, None)
        if leaves > 1:
            g = (risk[k] - leaf_risk) / (leaves - 1)
            link[k] = g if digits is None else round(g, digits)
            heapq.heappush(weakest, (link[k], k))

    weakest: list[tuple[float, int]] = []
    for k in reversed(order):
        if k in children:
            update(k)
    while weakest and weakest[0][0] <= alpha:
        g, k = heapq.heappop(weakest)
        if link.get(k) != g:  # has changed or gone since
            continue
        gone = [k]
        for node in gone:
            gone += children.pop(node, [])
            link.pop(node, None)
        below[k] = (risk[k], 1)
        while k in parent:
            k = parent[k]
            update(k)

    kept = [root]
    for k in kept:
        kept += children.get(k, [])
    return pd.DataFrame({"node_id": kept, "is_leaf": [k not in children for k in kept]})


def best_first_cap(tree: pd.DataFrame, max_leaves: int) -> set[int]:
    """Node ids kept when the tree is grown best-first up to ``max_leaves`` leaves:
    starting from the root, the frontier node with the largest weighted impurity
    decrease (weight / root weight * gain; ties to the smaller id) is expanded
    while the leaf count is below the cap. Runs per tree on an executor."""
    by_id = {int(r.node_id): r for r in tree.itertuples(index=False)}
    root = min(by_id, key=lambda k: (by_id[k].depth, k))
    w_root = float(by_id[root].weight) or 1.0

    def splittable(k):
        r = by_id[k]
        return r.feature is not None and not pd.isna(r.feature) and int(r.left_id) in by_id and int(r.right_id) in by_id

    kept = {root}
    frontier = {root} if splittable(root) else set()
    leaves = 1
    while frontier and leaves < max_leaves:
        k = max(frontier, key=lambda j: (float(by_id[j].weight) / w_root * float(by_id[j].gain), -j))
        frontier.discard(k)
        for child in (int(by_id[k].left_id), int(by_id[k].right_id)):
            kept.add(child)
            if splittable(child):
                frontier.add(child)
        leaves += 1
    return kept
