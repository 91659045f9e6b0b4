"""Sampled Shapley values against the exact ones."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sevkit.functions.hashing import row_hash
from sevkit.operators import explain
from sevkit.plans import explain_queries
from sevkit.sources.tables import read_table


def test_sampled_values_agree_with_exact_ones():
    rng = np.random.default_rng(4)
    predict = lambda x: np.maximum(0, x[:, 0] * x[:, 1] + x[:, 2]) + x[:, 0]
    x, background = rng.normal(size=(5, 3)), rng.normal(size=(40, 3))
    want = np.zeros(x.shape)
    for order in permutations(range(3)):
        for i, row in enumerate(x):
            mixed = background.copy()
            for f in order:
                before = predict(mixed).mean()
                mixed[:, f] = row[f]
                want[i, f] += (predict(mixed).mean() - before) / 6
    got = explain.sampled_shap(predict, x, background, orders=200)
    assert np.abs(got - want).max() < 0.03
    assert np.allclose(got.sum(axis=1), predict(x) - predict(background).mean())


def test_wide_table(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    got = explain_queries.shap_wide_table(spark, sf001).toPandas().pivot(index="vec_id", columns="feature", values="shap_value")
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in table.where(F.size("embedding") == 64).collect()}
    assert set(got.index) == set(rows) and got.shape[1] == 64
    sample = [r["vec_id"] for r in table.where(F.size("embedding") == 64).orderBy(row_hash(42, "sample", "vec_id"), "vec_id").limit(100).collect()]
    base = np.stack([rows[i] for i in sample])
    for i in list(rows)[:20]:  # features act in pairs, so each pair has its own exact values
        x, want = rows[i], []
        for a in range(0, 64, 2):
            f = lambda u, v: np.maximum(0, u + 2 * v).mean()
            none, first, second, both = f(base[:, a], base[:, a + 1]), f(x[a], base[:, a + 1]), f(base[:, a], x[a + 1]), f(x[a], x[a + 1])
            want += [(first - none + both - second) / 2, (second - none + both - first) / 2]
        assert got.loc[i].to_numpy() == pytest.approx(np.array(want), abs=1e-9)


def test_no_background_no_values(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0])], "id long, features array<double>")
    assert explain.explain_rows(rows, rows.limit(0), explain_queries.paired_relu).count() == 0


def test_tasks_explain_few_rows_each(spark, sf001, monkeypatch):
    monkeypatch.setattr(explain_queries, "TASK_ROWS", 1)
    rows = read_table(spark, sf001, "embeddings").where(F.size("embedding") == 64).count()
    assert rows > spark.sparkContext.defaultParallelism
    assert explain_queries.shap_wide_table(spark, sf001).rdd.getNumPartitions() == rows
