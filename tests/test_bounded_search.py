"""The search by ranges of values finds the same splits as the plain search, and looks at few ranges closely."""

import pytest

from sevkit.operators import splits
from sevkit.operators.splits import SplitSpec, best_splits, value_edges_for


@pytest.mark.parametrize("task, criterion", [("regression", "variance"), ("classification", "gini"), ("classification", "entropy")])
def test_bounded_search_finds_the_best_split(spark, monkeypatch, task, criterion):
    rows = spark.range(20_000).selectExpr(
        "0 AS key", "1 + id % 2 AS node", "pmod(xxhash64(id), 9973) / 10D AS a", "pmod(xxhash64(id, 1), 9973) / 10D AS b", "1L + id % 3 AS w", "id")
    rows = rows.selectExpr("*", "if(a > 400 + 100 * node, 9D, 0D) + pmod(xxhash64(id, 2), 100) / 20D - 6 AS y")
    rows = rows.selectExpr("*", "cast(1 + floor((y + 6) / 5) AS int) AS label")
    searched = []
    monkeypatch.setattr(splits, "cut_lineage", lambda df: searched.append(df.count()) or df)
    find = lambda edges: {r["node"]: r.asDict() for r in best_splits(
        rows, ["key", "node"], ["a", "b"], SplitSpec(task=task, criterion=criterion, min_leaf=20), classes=[1, 2, 3], value_edges=edges).collect()}
    found, plain = find(value_edges_for(rows, ["a", "b"], 20_000, least=64)), find(None)
    assert found.keys() == plain.keys() == {1, 2}
    for node in plain:
        assert found[node] == pytest.approx(plain[node])
    assert 2 <= searched[0] < 64  # of 2 nodes * 2 columns * 64 ranges
