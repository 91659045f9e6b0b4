"""Queries without an oracle SQL, checked against brute-force versions on the
smallest scale or against the laws they promise."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import brute
from sevkit import FEATURES
from sevkit.plans import common, prep_queries


def _usable_pdf(spark, data_dir):
    return common.usable(spark, data_dir).select("id", *FEATURES, "severity", "label").toPandas()


def _within_rank_error(values: np.ndarray, edge: float, target_rank: float) -> bool:
    """Some 1-based position r holding ``edge`` has |r - target_rank| <= 0.001 n + 1."""
    s = np.sort(values)
    n = len(s)
    positions = np.flatnonzero(s == edge) + 1
    return bool(len(positions)) and bool(np.min(np.abs(positions - target_rank)) <= 0.001 * n + 1)


def test_feature_bin_edges_rank_error(spark, sf001):
    obs = common.obs(spark, sf001).toPandas()
    edges = prep_queries.feature_bin_edges(spark, sf001).toPandas()
    assert len(edges) == 93
    for f in FEATURES:
        vals = obs[f].dropna().to_numpy()
        mine = edges[edges["feature"] == f].sort_values("q")
        assert list(mine["q"]) == list(range(1, 32))
        assert mine["edge"].is_monotonic_increasing
        for q, e in zip(mine["q"], mine["edge"]):
            assert _within_rank_error(vals, e, q / 32 * len(vals)), (f, q, e)


def test_severity_quartiles_rank_error(spark, sf001):
    obs = common.obs(spark, sf001).toPandas()
    got = prep_queries.severity_quartiles_approx(spark, sf001).toPandas()
    groups = {None: obs["severity"].dropna().to_numpy()}
    for label, part in obs.groupby("label"):
        groups[int(label)] = part["severity"].dropna().to_numpy()
    assert len(got) == 3 * len(groups)
    for r in got.itertuples(index=False):
        key = None if pd.isna(r.label) else int(r.label)
        vals = groups[key]
        assert _within_rank_error(vals, r.value, r.p / 100 * len(vals)), (key, r.p, r.value)


def _route(tree: dict, x: np.ndarray) -> int:
    node = 1
    while tree[node][1] is not None:
        node = 2 * node if x[tree[node][1]] <= tree[node][2] else 2 * node + 1
    return node


def test_run_log_merge_is_idempotent_and_keeps_latest(spark, sf001, tmp_path):
    from sevkit.sources import sinks
    from sevkit.sources.tables import read_table

    log = read_table(spark, sf001, "run_log")
    table = str(tmp_path / "runs")
    assert sinks.merge_run_log(log, table) == 1
    assert sinks.merge_run_log(log, table) is None
    first = sinks.read_run_table(spark, table)
    assert first.count() == log.select("run_id").distinct().count()
    # A later entry for one run replaces it; an earlier one does not.
    one = first.orderBy("run_id").limit(1)
    later = one.withColumn("logged_at", F.col("logged_at") + F.expr("INTERVAL 1 DAY")).withColumn("rmse", F.lit(1.5))
    earlier = one.withColumn("logged_at", F.col("logged_at") - F.expr("INTERVAL 1 DAY")).withColumn("rmse", F.lit(9.5))
    assert sinks.merge_run_log(earlier, table) is None
    assert sinks.merge_run_log(later, table) == 2
    run_id = one.first()["run_id"]
    assert sinks.read_run_table(spark, table).filter(F.col("run_id") == run_id).first()["rmse"] == 1.5


def _prune_brute(nodes: pd.DataFrame, alpha: float) -> dict:
    """Weakest-link pruning written from its definition: repeatedly cut the internal
    node with the smallest g(t) <= alpha (ties to the smaller id)."""
    by_id = {int(r.node_id): r for r in nodes.itertuples(index=False)}
    w_root = float(by_id[0].weight)
    children = {k: (int(r.left_id), int(r.right_id)) for k, r in by_id.items() if isinstance(r.feature, str)}

    def reach(k, cut):
        out = [k]
        if k in children and k not in cut:
            for c in children[k]:
                out += reach(c, cut)
        return out

    def leaves(k, cut):
        return [n for n in reach(k, cut) if n not in children or n in cut]

    cut: set = set()
    while True:
        best = None
        for k in reach(0, cut):
            if k not in children or k in cut:
                continue
            lv = leaves(k, cut)
            risk = lambda n: float(by_id[n].impurity) * float(by_id[n].weight) / w_root
            g = (risk(k) - sum(risk(n) for n in lv)) / (len(lv) - 1)
            if g <= alpha and (best is None or (g, k) < best):
                best = (g, k)
        if best is None:
            break
        cut.add(best[1])
    return {k: (k not in children or k in cut) for k in reach(0, cut)}


def test_prune_given_tree_matches_definition(spark, sf001):
    from sevkit.plans import model_queries
    from sevkit.sources.tables import read_table

    nodes = read_table(spark, sf001, "tree_nodes").filter(
        (F.col("model_name") == "sev_tree_a") & (F.col("tree_id") == 0)).dropDuplicates(["node_id"]).toPandas()
    want = _prune_brute(nodes, 1.0)
    got = {r["node_id"]: r["is_leaf"] for r in model_queries.prune_given_tree(spark, sf001).collect()}
    assert got == want
