"""Worked cases for ties, empty classes and boundaries, on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from sevkit.functions.hashing import row_hash, row_hash_py
from sevkit.operators import prepare, sampling
from sevkit.operators import nodes as N
from sevkit.operators.grower import TreeConfig, grow
from sevkit.operators.splits import SplitSpec, best_splits


def test_row_hash_known_value(spark):
    assert row_hash_py(42, "split", 7) == 1059848688122566974
    got = spark.range(7, 8).select(row_hash(42, "split", "id").alias("h")).first()["h"]
    assert got == 1059848688122566974


def test_clean_numeric(spark):
    df = spark.createDataFrame([(" 42.5;",), ("-3.0kg",), ("1,5",), ("abc",), ("1.2.3",), (None,)], "s string")
    got = [r[0] for r in df.select(prepare.clean_numeric("s")).collect()]
    assert got == [42.5, -3.0, 15.0, None, None, None]


def test_standardize_uses_population_deviation(spark):
    train = spark.createDataFrame([(1, 1.0), (2, 3.0)], "id long, qpa double")
    moments = prepare.collect_moments(prepare.feature_moments(train, ["qpa"]))
    assert moments["qpa"] == (2.0, 1.0)
    got = [r[0] for r in prepare.standardize(train, moments, ["qpa"]).orderBy("id").select("qpa_z").collect()]
    assert got == [-1.0, 1.0]


def test_holdout_sizes_and_partition_independence(spark):
    df = spark.range(1, 12)
    split = sampling.holdout_split(df, 0.3, 42)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 7, "validation": 4}
    again = sampling.holdout_split(df.repartition(5), 0.3, 42)
    a = sorted((r["id"], r["split"]) for r in split.collect())
    b = sorted((r["id"], r["split"]) for r in again.collect())
    assert a == b


def test_kfold_sizes(spark):
    folds = sampling.kfold_assignment(spark.range(1, 12), 5, 77)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [3, 2, 2, 2, 2]


def test_stratified_folds_balance(spark):
    df = spark.range(0, 103).withColumn("label", (F.col("id") % 3).cast("int"))
    folds = sampling.stratified_kfold_assignment(df, 5, 77)
    per = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in per)


def test_bootstrap_weights_sum_to_n(spark):
    w = sampling.bootstrap_weights(spark.range(0, 57), 4, 123)
    sums = {r["tree_id"]: r["s"] for r in w.groupBy("tree_id").agg(F.sum("weight").alias("s")).collect()}
    assert sums == {0: 57, 1: 57, 2: 57, 3: 57}


def _split_of(spark, xs, ys, task, criterion):
    rows = [(0, 1, i, float(x), y, 1) for i, (x, y) in enumerate(zip(xs, ys))]
    col = "y double" if task == "regression" else "label int"
    df = spark.createDataFrame(rows, f"key int, node long, id long, a double, {col}, w long")
    classes = sorted(set(ys)) if task == "classification" else ()
    return best_splits(df, ["key", "node"], ["a"], SplitSpec(task=task, criterion=criterion), classes=classes).first()


def test_regression_split(spark):
    best = _split_of(spark, [1, 2, 3, 4], [0.0, 0.0, 10.0, 10.0], "regression", "variance")
    assert best["threshold"] == 2.0 and best["gain"] == pytest.approx(25.0)


def test_gini_split_tie_goes_to_smaller_threshold(spark):
    best = _split_of(spark, [1, 2, 3], [1, 2, 1], "classification", "gini")
    assert best["threshold"] == 1.0 and best["gain"] == pytest.approx(0.1111, abs=1e-4)


def test_xor_gives_a_single_leaf(spark):
    rows = [(0, i, float(a), float(b), float(a ^ b), 1) for i, (a, b) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)])]
    df = spark.createDataFrame(rows, "key int, id long, qpa double, pulse double, severity double, w long")
    cfg = TreeConfig(features=("qpa", "pulse"), max_depth=3, min_split=2, min_leaf=1)
    for local in (0, 100):
        nodes = grow(df, cfg, local_rows=local).nodes.collect()
        assert len(nodes) == 1 and nodes[0]["feature"] is None


def test_hard_vote_tie_goes_to_earliest_tree(spark):
    df = spark.createDataFrame([([3, 2, 2, 3],), ([1, 4, 4],)], "v array<int>")
    got = [(r["x"]["cls"], r["x"]["votes"]) for r in df.select(N.hard_vote(F.col("v")).alias("x")).collect()]
    assert got == [(3, 2), (4, 2)]


def test_importances_weighted_and_plain(spark):
    rows = [("m", 0, 0, "a", 4.0, 10.0), ("m", 0, 1, "b", 4.0, 2.0), ("m", 0, 2, None, None, 8.0)]
    nodes = spark.createDataFrame(rows, "model_name string, tree_id int, node_id long, feature string, gain double, weight double")
    w = {r["feature"]: r["importance"] for r in N.importances(nodes, True, ["a", "b"]).collect()}
    u = {r["feature"]: r["importance"] for r in N.importances(nodes, False, ["a", "b"]).collect()}
    assert (round(w["a"], 4), round(w["b"], 4)) == (0.8333, 0.1667) and (u["a"], u["b"]) == (0.5, 0.5)


def test_pruning_alpha_boundary():
    import pandas as pd

    tree = pd.DataFrame(
        [(1, "a", 2, 3, 25.0, 4.0), (2, None, None, None, 0.0, 2.0), (3, None, None, None, 0.0, 2.0)],
        columns=["node_id", "feature", "left_id", "right_id", "impurity", "weight"],
    )
    kept_24 = N.cost_complexity_prune(tree, 24.0)
    kept_25 = N.cost_complexity_prune(tree, 25.0)
    assert len(kept_24) == 3 and list(kept_25["node_id"]) == [1] and bool(kept_25["is_leaf"].iloc[0])


@pytest.mark.parametrize("task", ["regression", "classification"])
def test_grower_matches_brute_force(spark, task):
    rng = np.random.default_rng(7)
    n = 300
    x = np.round(rng.uniform(0, 10, size=(n, 3)), 1)
    if task == "regression":
        y = np.round(x[:, 0] * 2 + np.where(x[:, 1] > 5, 10, 0) + rng.normal(0, 1, n), 2)
    else:
        y = (x[:, 0] > 4).astype(int) + (x[:, 2] > 7).astype(int) + 1
    w = rng.integers(0, 3, size=n)  # bootstrap-like counts, some rows held out
    rows = [(0, i, *map(float, x[i]), float(y[i]) if task == "regression" else int(y[i]), int(w[i])) for i in range(n)]
    col = "severity double" if task == "regression" else "label int"
    df = spark.createDataFrame(rows, f"key int, id long, qpa double, pulse double, resp double, {col}, w long")
    cfg = TreeConfig(task=task, criterion="variance" if task == "regression" else "gini",
                     max_depth=4, min_split=6, min_leaf=3)
    classes = sorted(set(int(v) for v in y)) if task == "classification" else ()
    keep = w > 0
    want = brute.fit(x[keep], y[keep].astype(float) if task == "regression" else y[keep], w[keep].astype(float),
                     task, 4, 6, 3, classes)
    for local in (0, 10_000):
        got = {r["node_id"]: r for r in grow(df, cfg, local_rows=local).nodes.collect()}
        assert set(got) == set(want)
        for k, (depth, f, v, cnt, pred) in want.items():
            g = got[k]
            assert g["depth"] == depth and g["n"] == cnt
            assert (g["feature"] is None) == (f is None)
            if f is not None:
                assert g["feature"] == ["qpa", "pulse", "resp"][f] and g["threshold"] == v
            assert math.isclose(g["prediction"], pred, rel_tol=1e-9, abs_tol=1e-9)


def test_feature_draw_same_in_task_and_level_wise(spark):
    rng = np.random.default_rng(11)
    n = 240
    x = np.round(rng.uniform(0, 10, size=(n, 3)), 1)
    y = (x[:, 0] > 5).astype(int) + (x[:, 1] > 3).astype(int) + 1
    rows = [(t, i, *map(float, x[i]), int(y[i]), int(rng.integers(0, 3))) for t in range(3) for i in range(n)]
    df = spark.createDataFrame(rows, "key int, id long, qpa double, pulse double, resp double, label int, w long")
    cfg = TreeConfig(task="classification", criterion="gini", max_depth=5, min_split=3, min_leaf=2,
                     features_per_node=1, feature_seed=123)
    cols = ["key", "node_id", "feature", "threshold", "n", "prediction"]
    level_wise = sorted(tuple(r) for r in grow(df, cfg, local_rows=0).nodes.select(*cols).collect())
    in_task = sorted(tuple(r) for r in grow(df, cfg, local_rows=10_000).nodes.select(*cols).collect())
    assert level_wise == in_task


def test_csv_readers(spark, tmp_path):
    from sevkit.sources.tables import read_blind_csv, read_labeled_csv

    # Made-up rows in the headerless layouts.
    (tmp_path / "lab.csv").write_text("1,10,7,1.5,80,12,40,2\n2,11,7.5,-2,95,14,55.5,3\n")
    (tmp_path / "blind_full.csv").write_text("5,9,6,1,80,12,40.5;\n6,9,6,1,90,12,n/a\n")
    (tmp_path / "blind_red.csv").write_text('7,-1,120,18,"1,5"\n')
    labeled = read_labeled_csv(spark, str(tmp_path / "lab.csv"))
    assert [(r["id"], r["label"]) for r in labeled.orderBy("id").collect()] == [(1, 2), (2, 3)]
    blind = read_blind_csv(spark, str(tmp_path / "blind_*.csv")).orderBy("id").collect()
    assert [(r["id"], r["severity"], r["layout"]) for r in blind] == [
        (5, 40.5, "full"), (6, None, "full"), (7, 15.0, "reduced")]
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "e.csv").write_text("")
    with pytest.raises(ValueError):
        read_labeled_csv(spark, str(tmp_path / "empty"))


def test_class_weights_same_in_task_and_level_wise(spark):
    rng = np.random.default_rng(5)
    n = 300
    x = np.round(rng.uniform(0, 10, size=(n, 3)), 1)
    y = (x[:, 0] > 6).astype(int) * 2 + (x[:, 2] > 8).astype(int) + 1
    weight_of = {1: 0.4, 2: 2.5, 3: 1.0, 4: 3.0}
    rows = [(0, i, *map(float, x[i]), int(y[i]), weight_of[int(y[i])], 1) for i in range(n)]
    df = spark.createDataFrame(rows, "key int, id long, qpa double, pulse double, resp double, label int, w double, c long")
    cfg = TreeConfig(task="classification", criterion="gini", max_depth=4, min_split=6, min_leaf=5)
    cols = ["node_id", "feature", "threshold", "n", "weight", "prediction"]
    level_wise = sorted(tuple(r) for r in grow(df, cfg, local_rows=0, count="c").nodes.select(*cols).collect())
    in_task = sorted(tuple(r) for r in grow(df, cfg, local_rows=10_000, count="c").nodes.select(*cols).collect())
    assert [r[:4] + r[5:] for r in level_wise] == [r[:4] + r[5:] for r in in_task]
    assert all(math.isclose(a[4], b[4]) for a, b in zip(level_wise, in_task))
    root = [r for r in level_wise if r[0] == 1][0]
    assert root[3] == n and math.isclose(root[4], sum(weight_of[int(v)] for v in y))


def test_group_impurities(spark):
    from sevkit.operators.impurity import group_impurities

    rows = [("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 3.0), ("a", 2, 4.0), ("b", 3, 5.0), ("b", 3, 5.0),
            ("b", 2, 5.0), ("b", 2, 5.0)]
    df = spark.createDataFrame(rows, "g string, label int, severity double")
    got = {r["g"]: r for r in group_impurities(df, ["g"]).collect()}
    assert got["a"]["gini"] == 0.5 and math.isclose(got["a"]["entropy"], 1.0, abs_tol=1e-9)
    assert got["a"]["mean"] == 2.5 and got["a"]["variance"] == 1.25
    assert got["b"]["majority"] == 2 and got["b"]["variance"] == 0.0
