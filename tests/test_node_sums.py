"""Rows that train many trees are summed within the tasks, and earlier copies of them are deleted."""

import os

import pytest
from pyspark.sql import functions as F

from sevkit import session
from sevkit.operators import grower, membership
from sevkit.operators.grower import TreeConfig, grow
from sevkit.operators.node_sums import WHOLE, NodeSums


def packed_rows(spark):
    trees = F.expr("transform(sequence(0, 9), t -> struct(t AS key, cast((id + t) % 3 AS long) AS w))")
    rows = spark.range(0, 4000, 1, 2).selectExpr("id", "id % 40 / 4D AS a", "cast(id % 7 AS double) AS y").withColumn("trees", trees)
    return rows, membership.pack(rows, F.col("trees"))


def test_sums_of_ranges_and_values(spark):
    rows, packed = packed_rows(spark)
    plain = rows.selectExpr("a", "y", "inline(trees)").where("w > 0").selectExpr("*", "cast(a >= 2 AS int) + cast(a >= 5 AS int) AS b")
    sums = NodeSums(packed, ["a"], "y", [], {"a": [2.0, 5.0]})
    found = {(r["key"], r["_b"]): r for r in sums.by_range().where(F.col("fpos") != WHOLE).collect()}
    want = plain.groupBy("key", "b").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("s"), F.min("a").alias("least")).collect()
    assert len(found) == len(want) == 30
    for r in want:
        got = found[r["key"], r["b"]]
        assert (got["_n"], got["_k"], got["_bmin"]) == (r["n"], r["n"], r["least"]) and got["_s"] == pytest.approx(r["s"])
    wanted = spark.createDataFrame([(3, 1, 0, 1)], "key int, node long, fpos int, _b int")
    values = {r["value"]: r["_n"] for r in sums.by_value(wanted).collect()}
    assert values == {r["a"]: r["n"] for r in plain.where("key = 3 AND b = 1").groupBy("a").agg(F.sum("w").alias("n")).collect()}


def test_growth_keeps_one_copy_of_the_rows(spark, monkeypatch):
    rows, _ = packed_rows(spark)
    folders, cut = [], grower.cut_lineage

    def stored(df):
        out = cut(df)
        if "state" in df.columns:
            folders.append(session._WRITTEN[out].removeprefix("file:"))
        return out

    monkeypatch.setattr(grower, "cut_lineage", stored)
    grown = grow(rows, TreeConfig(max_depth=2, features=("a",)), target="y", local_rows=0)
    assert [os.path.exists(folder) for folder in folders] == [False] * (len(folders) - 1) + [True] and len(folders) > 2
    assert grown.leaves.count() == 40_000
