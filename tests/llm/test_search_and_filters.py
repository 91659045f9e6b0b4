"""Ranked search, line quality and the filter audit against plain computations over small made-up tables."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sevkit.llm import filter_audit, lexical_search, line_quality, queries

from .conftest import prose

SPACED = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """The made-up documents with copies, junk and a clashing column, a benchmark and labels, as tables in a folder."""
    root = str(tmp_path_factory.mktemp("tables"))
    more = [
        (20 + i, t, "en", "a", "own") for i, t in enumerate([
            prose(1, 120), prose(1, 120), "one two one two one two " * 20 + "\nMENU | HOME | NEWS\none two", "ALL WORDS SHOUT " * 30,
            prose(4, 260).replace(" ", " & ", 40), "One line. " * 60 + "\nsame\nsame\n \n\nsame", prose(5, 300) + ".\n" + prose(6, 300) + "!",
        ])
    ]
    docs = documents.unionByName(spark.createDataFrame(more, documents.schema))
    docs.write.parquet(f"{root}/documents.parquet")
    items = [(1, prose(1, 30)), (2, "One, TWO and two!"), (3, None), (4, "..."), (5, "grüße GRÜSSE ñandú unseen"), (6, prose(2, 400))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(1, 1, 0), (2, 1, 1), (7, 0, 1), (20, None, 1), (21, 1, None), (21, 1, 0), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def texts(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def best_by_definition(docs, items, k):
    words = lambda t: re.findall(lexical_search.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(words(t)) for i, t in docs if words(t)}
    n_docs, total = len(counts), sum(c.total() for c in counts.values())
    for item, text in items:
        scores = Counter()
        for word in set(words(text)):
            holding = [i for i in counts if word in counts[i]]
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(holding) + 1)))
            for i in holding:
                m = 10 + 90 * counts[i].total() * n_docs // total
                scores[i] += weight * (10**9 * counts[i][word] // (1000 * counts[i][word] + 8 * m))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1))


@pytest.mark.parametrize("postings, frontier, pass_words", [(1_000_000, 256, 2_000_000), (40, 1, 50)])
def test_ranked_search(spark, folder, monkeypatch, postings, frontier, pass_words):
    monkeypatch.setattr(lexical_search, "PASS_WORDS", pass_words)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = sorted(best_by_definition([(i, r["text"]) for i, r in texts(spark, folder).items()], items, 10))
    assert len(want) > 20
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "FRONTIER", frontier)
    assert sorted(tuple(r) for r in queries.ranked_documents(spark, folder).collect()) == want


def test_search_of_equal_texts_and_empty_tables(spark, documents, empty):
    copies = spark.createDataFrame([(i, "same words here") for i in range(50, 0, -1)], "doc_id long, text string").repartition(3)
    item = spark.createDataFrame([("a", "words"), ("a", "same"), (None, "here")], "item_id string, text string")
    other = copies.union(spark.createDataFrame([(i, "other text") for i in range(100, 160)], copies.schema))
    found = lexical_search.search(other, item, k=4).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [(i, k, k) for i in (None, "a") for k in range(1, 5)]
    assert lexical_search.search(empty, item).count() == 0
    assert lexical_search.search(documents, item.limit(0)).count() == 0


def test_a_segment_scores_few_documents():
    """Bounds keep most documents unscored: rare words stand in few places."""
    import numpy as np

    rng = np.random.default_rng(5)
    words, docs = np.divmod(np.unique(rng.integers(0, 50 * 4000, 40_000)), 4000)
    impacts = rng.pareto(1.2, len(words)).astype(np.int64) + 1
    segment, seen = lexical_search.Segment(words, docs, impacts, 4000), 0
    bounds = segment.bounds

    def counted(low, high):
        nonlocal seen
        seen += len(low)
        return bounds(low, high)

    segment.bounds = counted
    query = np.array([3, 11, 42])
    scores = np.bincount(docs[np.isin(words, query)], impacts[np.isin(words, query)], 4000).astype(np.int64)
    order = np.lexsort((np.arange(4000), -scores))[:10]
    got = segment.best(query, 10)
    assert got[1].tolist() == order.tolist() and got[0].tolist() == scores[order].tolist()
    assert seen < 800


def test_text_figures(spark, folder):
    got = {r["doc_id"]: r for r in queries.text_quality(spark, folder).collect()}
    rows = texts(spark, folder)
    assert set(got) == set(rows)
    for i, r in rows.items():
        text = r["text"] or ""
        words, seen, repeated = re.findall(SPACED, text), set(), 0
        for line in text.split("\n"):
            if re.search(SPACED, line):
                repeated += line in seen
                seen.add(line)
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed)
        assert not (failed and got[i]["kept"])
    assert got[26]["kept"] and not got[23]["kept"]
    # A filter on the result must not change it.
    assert queries.text_quality(spark, folder).where("n_repeat_words > 0 and not kept").count() == sum(r["n_repeat_words"] > 0 and not r["kept"] for r in got.values())


def test_lines_go_before_documents(spark, empty):
    prose_line = "The river rose in spring. It fell again by June."
    rows = [
        (1, f"Home | News | About us | Contact\n{prose_line}\n\n{prose_line}\nAll Rights Reserved."),
        (2, "Home | News | Contact\nTitle without an end\n" + prose_line[:25]), (3, None), (4, " \n"), (5, "那里有一条河。\n它很长！"),
        (6, "SALE TODAY. BUY NOW.\n" + " ".join([prose_line] * 4)), (7, "$$$ ### win.\n" + prose_line), (8, "x" * 300_000 + " Y" * 100_000 + "."),
    ]
    table = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, lost string")
    got = {r["doc_id"]: r for r in line_quality.clean_lines(table, most_lost=0.5).collect()}
    assert got[1]["clean_text"] == f"{prose_line}\n\n{prose_line}" and [tuple(x) for x in got[1]["removed"]] == [(0, "navigation"), (4, "notice")]
    assert [tuple(x) for x in got[2]["removed"]] == [(0, "navigation"), (1, "punctuation")]
    assert [x["rule"] for i in (6, 7) for x in got[i]["removed"]] == ["capitals", "symbols"]
    assert {i: r["kept"] for i, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True, 7: True, 8: True}
    assert line_quality.clean_lines(empty).count() == 0


def test_removal_runs_cover_every_order_once():
    runs = filter_audit.removal_runs(4)
    for mask in range(1, 16):
        for rank, order in enumerate(permutations(range(4))):
            step = next(i for i, f in enumerate(order) if mask >> f & 1)
            assert [r[1:3] for r in runs if r[0] == mask and r[3] <= rank < r[4]] == [(step + 1, order[step])]


def test_filter_orders(spark, folder, documents):
    rows = texts(spark, folder).values()
    good, toxic, parts, want = {1, 2, 21}, {2, 7, 20}, defaultdict(Counter), {}
    for r in rows:
        text = r["text"] or ""
        words = re.findall(SPACED, text)
        fails = (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), any((o["text"] or "") == text and o["doc_id"] < r["doc_id"] for o in rows),
        )
        parts[r["lang"] or ""]["".join(f for f, failed in zip("ABCDE", fails) if failed), r["doc_id"] in good, r["doc_id"] in toxic] += 1
    for part, counts in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            kept = counts.total()
            for i, f in enumerate(order):
                gone = {m: n for m, n in counts.items() if f in m[0] and not set(order[:i]) & set(m[0])}
                kept, removed = kept - sum(gone.values()), sum(gone.values())
                total[f] += removed
                want[part, "".join(order), i + 1] = [
                    kept, removed, sum(n for m, n in counts.items() if f in m[0]) - removed, sum(n for m, n in counts.items() if m[0] == f),
                    sum(n for m, n in gone.items() if m[1]), sum(n for m, n in gone.items() if m[2]),
                ]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in queries.filter_orders(spark, folder).collect()}
    assert got == want


def test_copies_of_rows_without_id(spark, empty):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (3, "x"), (3, "x"), (4, "x"), (4, None), (5, "")], "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels, {"A": F.lit(None).cast("boolean")}, "E").where("filter_order = 'EA' and step = 1").first()
    assert (found["removed"], found["kept"]) == (2, 5)
    assert filter_audit.audit_filters(empty, labels, {"A": F.lit(True)}, "E").count() == 0
