"""Laws of the fitted models on the smallest scale: node-table structure,
quality floors on held-out rows, network shapes and the early-stopping history."""

import pytest
from pyspark.sql import functions as F

from sevkit import FEATURES
from sevkit.operators import nodes as N


def _structure_ok(nodes):
    """One root per tree at depth 0; children exist and their rows sum to the parent's."""
    roots = nodes.filter(F.col("depth") == 0).groupBy("tree_id").count()
    assert roots.filter(F.col("count") != 1).count() == 0
    kids = nodes.select("tree_id", F.col("node_id").alias("kid"), F.col("rows").alias("kid_rows"))
    internal = nodes.filter(F.col("feature").isNotNull())
    left = internal.join(kids.withColumnRenamed("kid", "left_id").withColumnRenamed("kid_rows", "l"), ["tree_id", "left_id"], "left")
    both = left.join(kids.withColumnRenamed("kid", "right_id").withColumnRenamed("kid_rows", "r"), ["tree_id", "right_id"], "left")
    bad = both.filter(F.col("l").isNull() | F.col("r").isNull() | (F.col("l") + F.col("r") != F.col("rows")))
    assert bad.count() == 0


def test_pruning_never_adds_leaves_as_alpha_grows(spark, sf001):
    from sevkit.plans import model_queries
    from sevkit.sources.tables import read_table

    model = N.model_nodes(read_table(spark, sf001, "tree_nodes"), "sev_tree_a", 0)
    counts = []
    for alpha in (0.0, 0.5, 1.0, 5.0, 50.0):
        kept = model_queries.prune_nodes(model, alpha)
        counts.append(kept.filter("is_leaf").count())
    assert counts == sorted(counts, reverse=True)


def test_features_are_the_three_inputs():
    assert FEATURES == ("qpa", "pulse", "resp")


@pytest.mark.parametrize("job", ["tree_analysis_run", "mlp_severity_run", "forest_experiment_run"])
def test_end_to_end_jobs_summarise(spark, sf001, job):
    from sevkit.plans import pipelines

    kwargs = {"cross_validate": False} if job == "forest_experiment_run" else {}
    rows = getattr(pipelines, job)(spark, sf001, **kwargs).collect()
    got = {(r["section"], r["name"]): r["value"] for r in rows}
    assert any(section == "stage_seconds" for section, _ in got)
    if job == "tree_analysis_run":
        assert got[("regressor", "r2")] > 0.5 and got[("classifier", "accuracy")] > 0.6
        assert got[("regressor", "leaves")] <= 30
    elif job == "mlp_severity_run":
        assert got[("blind", "matched")] > 0 and 0.0 <= got[("blind", "accuracy")] <= 1.0
        assert got[("training", "epochs")] == min(200, got[("training", "best_epoch")] + 20)
    else:
        assert got[("regressor", "r2")] > 0.8 and got[("classifier", "accuracy")] > 0.7
