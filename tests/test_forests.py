"""Forests and deep trees: growth without a depth limit, scoring from the stored nodes,
cross-validation, class weights, and the run log."""

import numpy as np
import pandas as pd
import pytest

from sevkit.operators import local_tree, sampling
from sevkit.operators.grower import TreeConfig, grow

ROWS = "key int, id long, qpa double, pulse double, resp double, severity double, w long"


def test_unlimited_trees_grow_past_62_levels():
    n = 80  # values grow so fast that each split takes off the largest one
    frame = pd.DataFrame({"key": 0, "node": 3, "depth": 1, "root_n": 2.0 * n, "id": range(n), "a": np.arange(n, dtype=float), "y": 2.5 ** np.arange(n), "w": 1.0, "c": 1})
    columns = local_tree.subtree_schema("int", "bigint")[1]
    params = {"features": ["a"], "regression": True, "classes": [], "criterion": "variance", "max_depth": None, "min_split": 2, "min_leaf": 1,
              "digits": 0, "threshold": "observed", "min_weighted_decrease": 0.0, "center": 0.0, "heap": False, "columns": columns, "draw": None}
    grown = local_tree.grow_subtrees(frame, params)
    nodes = grown[grown["kind"] == "node"]
    assert nodes["depth"].max() > 62 and nodes["node_id"].is_unique and len(nodes) == 2 * n - 1
    rows, inner = nodes.set_index("node_id")["n"], nodes[nodes["feature"].notna()]
    assert (rows[inner["left_id"]].to_numpy() + rows[inner["right_id"]].to_numpy() == inner["n"]).all()


def test_routing_shuffles_no_rows(spark, monkeypatch):
    from sevkit.operators import grower

    plans, cut = [], grower.cut_lineage
    monkeypatch.setattr(grower, "cut_lineage", lambda df: plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())) or cut(df))
    rows = [(0, i, float(i), 0.0, 0.0, float(i * i), 1) for i in range(100)]
    grow(spark.createDataFrame(rows, ROWS), TreeConfig(max_depth=3), local_rows=0)
    routed = [plan for columns, plan in plans if "state" in columns]
    assert len(routed) > 3 and all("Exchange" not in plan and "Join" not in plan for plan in routed[1:])


def test_draws_of_a_forest_are_shuffled_once(spark):
    rows = spark.createDataFrame([(3 * i, float(i)) for i in range(50)], "id long, severity double").coalesce(1)
    drawn = sampling.bootstrap_rows(rows, 4, 9, first_tree=10)
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(tree_id" not in plan and plan.count("hashpartitioning(pos") <= 2  # the draws, and the rows they meet
    want = {(r["id"], r["tree_id"] + 10): r["weight"] for r in sampling.bootstrap_weights(rows, 4, 9).collect()}
    assert {(r["id"], t["key"]): t["w"] for r in drawn.collect() for t in r["trees"]} == want
    assert sum(want.values()) == 4 * 50 and sampling.bootstrap_rows(rows.limit(0), 4, 9).count() == 0


def test_leaves_of_held_out_rows_alone(spark):
    rows = spark.createDataFrame([(0, i, float(i % 7), float(i), 0.0, float(i % 5), int(i % 3 > 0)) for i in range(90)], ROWS)
    config = TreeConfig(max_depth=None)
    every, held = grow(rows, config), grow(rows, config, training_leaves=False)
    of = lambda leaves: sorted((r["id"], r["node_id"]) for r in leaves.collect())
    assert of(held.leaves) == of(every.leaves.where("w = 0")) and len(of(held.leaves)) == 30
    assert held.nodes.count() == every.nodes.count()


def test_entropy_splits_same_in_task_and_level_wise(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.uniform(0, 5, (200, 3)), 1)
    y = (x[:, 0] > 2).astype(int) + (x[:, 1] > 3) + 1
    rows = [(0, i, *map(float, x[i]), int(y[i]), 1) for i in range(200)]
    df = spark.createDataFrame(rows, "key int, id long, qpa double, pulse double, resp double, label int, w long")
    config = TreeConfig(task="classification", criterion="entropy", max_depth=3, min_leaf=4)
    columns = ["node_id", "feature", "threshold", "n", "prediction"]
    level_wise, in_task = (sorted(tuple(r) for r in grow(df, config, local_rows=n).nodes.select(*columns).collect()) for n in (0, 1000))
    assert level_wise == in_task

    def entropy(part):
        p = np.bincount(part)[1:] / len(part)
        return -(p[p > 0] * np.log2(p[p > 0] + 1e-10)).sum()

    best = max(
        (round(entropy(y) - m.mean() * entropy(y[m]) - (~m).mean() * entropy(y[~m]), 9), -f, -v)
        for f in range(3) for v in np.unique(x[:, f])[:-1] for m in [x[:, f] <= v] if min(m.sum(), (~m).sum()) >= 4
    )
    assert level_wise[0][1:3] == (["qpa", "pulse", "resp"][-best[1]], -best[2])
