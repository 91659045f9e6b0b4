"""Stages of the corpus pipeline over small made-up rows."""

import corpus_pipeline

from .conftest import prose


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, d = (prose(seed, 60) for seed in (11, 12, 13, 14))
    rows = [(1, a), (1, a), (2, a + " more"), (None, b), (None, b + " more"), (3, c), (4, c), (4, d), (None, c), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.one_of_similar(spark, docs, "").collect()]
    assert sum(i is None and t in (b, b + " more") for i, t in kept) == 1
    others = [r for r in kept if r[0] is not None]
    assert sorted(others, key=str) == sorted([(1, a), (3, c), (4, d), (5, None), (5, None), (6, "")], key=str)
    assert len(kept) == 7
