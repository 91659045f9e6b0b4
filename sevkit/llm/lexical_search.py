"""Ranked search for words: the best documents for each of a set of queries, exactly.

A word counts the more the rarer it is, and the more often it stands in a document
for that document's length. Documents are first reduced to an index: their length and
how often each query word stands in them. A task then lays out the posting list of each
word over a segment of documents, with a sparse table that tells the highest
impact in any interval of documents at once. The sum of these over a query's words
bounds every score inside the interval. Search goes best first: it scores the document where
the greatest impact of the most promising interval lies, splits the interval there, and ends once no
interval can hold a better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sevkit.llm import textbuf
from sevkit.session import scratch_path, ship_package

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Words of queries that one pass over the documents looks for; more queries take more passes.
PASS_WORDS = 2_000_000

#: Postings that a task lays out at once; its tables take about 100 bytes for each.
SEGMENT_POSTINGS = 1_000_000

#: Intervals that are split together, so that NumPy works on many at a time.
FRONTIER = 256


def query_words(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, word): the distinct words of each query, A-Z in lower case."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    return items.select(F.col(item_col).alias("item"), F.explode(F.array_distinct(words)).alias("word")).distinct()


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, heads = textbuf.word_bounds(data, offsets, textbuf.ALPHANUMERIC)
    return textbuf.span_hashes(textbuf.prefix_sums(textbuf.LOWER[data]), starts, ends), heads


def word_index(docs: DataFrame, words: Sequence[str], doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, length, words, counts) of each document with a word at all: which of ``words`` stand in it, by
    position in that list, and how often."""
    hashes, _ = _hashes(*textbuf.buffers(pa.array(words, pa.string())))
    order = np.argsort(hashes)
    known = hashes[order]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textbuf.buffers(batch.column(1))
            for first, last in textbuf.slices(offsets):
                found, heads = _hashes(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                lengths = np.diff(heads)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    hit = known[at] == found
                    pair = np.repeat(np.arange(last - first), lengths)[hit] * len(known) + order[at[hit]]
                else:
                    pair = np.zeros(0, np.int64)
                pair, counts = np.unique(pair, return_counts=True)
                ends = np.searchsorted(pair, np.arange(last - first + 1) * max(len(known), 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pair % max(len(known), 1), counts)]
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(lengths, pa.int64()), *lists], ["doc", "length", "words", "counts"])
                yield rows.filter(pa.array(lengths > 0))

    kind = docs.schema[doc_col].dataType.simpleString()
    return docs.select(doc_col, text_col).mapInArrow(index, f"doc {kind}, length long, words array<int>, counts array<int>")


class Segment:
    """Posting lists over ``n_docs`` documents, laid end to end, with a sparse table over their impacts.

    ``table[j, p]`` is the position of the highest impact among the 2**j postings from p on, the
    earliest if several are equal. Ranges never leave their list, so one table serves all.
    """

    def __init__(self, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int):
        order = np.argsort(words.astype(np.int64) * n_docs + docs)
        self.n_docs = n_docs
        self.docs, self.impacts = docs[order], impacts[order]
        self.keys = words[order].astype(np.int64) * n_docs + self.docs
        longest = int(np.bincount(words).max()) if len(words) else 1
        self.table = np.zeros((longest.bit_length(), len(order)), np.int32)
        self.table[0] = np.arange(len(order))
        for j in range(1, len(self.table)):
            half, n = 1 << (j - 1), len(order) - (1 << j) + 1
            left, right = self.table[j - 1, :n], self.table[j - 1, half : half + n]
            self.table[j, :n] = np.where(self.impacts[left] >= self.impacts[right], left, right)
        self.level = np.frexp(np.arange(longest + 1))[1] - 1  # floor(log2)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of posting ranges [low, high), one range a word: the sum of their highest impacts, and
        the document with the greatest of these."""
        some = high > low
        level = self.level[np.maximum(high - low, 1)]
        left = self.table[level, np.where(some, low, 0)]
        right = self.table[level, np.where(some, high - (1 << level), 0)]
        top = np.where(self.impacts[left] >= self.impacts[right], left, right)
        impact = np.where(some, self.impacts[top], -1)
        greatest = top[np.arange(len(top)), impact.argmax(axis=1)]
        return np.maximum(impact, 0).sum(axis=1), self.docs[greatest]

    def best(self, words: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(scores, documents) of the ``k`` best with a score of at least ``least``, equal scores in document order."""
        first = words.astype(np.int64) * self.n_docs
        low, high = (np.searchsorted(self.keys, x)[None] for x in (first, first + self.n_docs))
        start = np.zeros(1, np.int64)  # the first document of each open interval
        scores, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not (high > low).any():
            return scores, docs
        bound, split = self.bounds(low, high)
        while True:
            if len(docs) == k:  # equal scores go to the earlier document
                open_ = (bound > scores[-1]) | ((bound == scores[-1]) & (start < docs[-1]))
            else:
                open_ = bound >= least
            bound, split, start, low, high = (x[open_] for x in (bound, split, start, low, high))
            if not len(bound):
                return scores, docs
            order = np.lexsort((start, -bound))
            now, later = order[:FRONTIER], order[FRONTIER:]
            doc, a, b, s = split[now], low[now], high[now], start[now]
            at = np.searchsorted(self.keys, first + doc[:, None])
            has = (at < b) & (self.docs[np.minimum(at, len(self.docs) - 1)] == doc[:, None])
            score = np.where(has, self.impacts[np.minimum(at, len(self.docs) - 1)], 0).sum(axis=1)
            good = score >= least
            scores, docs = np.concatenate([scores, score[good]]), np.concatenate([docs, doc[good]])
            top = np.lexsort((docs, -scores))[:k]
            scores, docs = scores[top], docs[top]
            low_, high_ = np.concatenate([a, at + has]), np.concatenate([at, b])
            start_ = np.concatenate([s, doc + 1])
            some = (high_ > low_).any(axis=1)
            bound_, split_ = self.bounds(low_[some], high_[some])
            bound, split, start, low, high = (
                np.concatenate([x[later], y])
                for x, y in ((bound, bound_), (split, split_), (start, start_[some]), (low, low_[some]), (high, high_[some]))
            )


def search(
    docs: DataFrame, items: DataFrame, k: int = 10,
    doc_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best rows of ``docs`` for each item, fewer if fewer score above 0.

    Equal scores stand by ascending document id (null first). Null and empty texts have no words: such documents are never found, and such
    items find nothing. Items that share an id form one query of all their words. Repeated documents are
    ranked one by one. Statistics cover all documents, and every document is searched.
    """
    ship_package(docs.sparkSession)
    wanted = query_words(items, item_col, item_text_col)
    passes = 1 + wanted.count() // PASS_WORDS
    found = None
    for i in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).groupBy("item").agg(F.collect_set("word").alias("words"))
        hits = _search_items(docs.select(doc_col, text_col), part.collect(), items.schema[item_col].dataType, k, doc_col, text_col)
        found = hits if found is None else found.union(hits)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_items(docs: DataFrame, items: list, item_type: T.DataType, k: int, doc_col: str, text_col: str) -> DataFrame:
    """(item_id, doc_id, score): the best of each part of the index for ``items`` (item, words)."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "words")
    words = sorted({w for _, own in items for w in own})
    number = {w: i for i, w in enumerate(words)}
    queries = [np.array([number[w] for w in own]) for _, own in items]
    ids = pa.array([item for item, _ in items], to_arrow_type(item_type))
    word_index(docs, words, doc_col, text_col).write.option("compression", "zstd").parquet(path)
    index = spark.read.parquet(path)
    n_docs, total = index.agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(words), np.int64)
    for word, n in index.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64) for _ in queries]  # the task's k best scores so far
        for part in _segments(batches):
            order = pc.sort_indices(part.column("doc"), null_placement="at_start")
            part = part.take(order)
            lengths = part.column("length").to_pylist()
            norm = np.array([8 * (10 + 90 * n * n_docs // total) for n in lengths], np.int64)
            lists, counts = part.column("words").combine_chunks(), part.column("counts").combine_chunks()
            doc = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
            word, count = lists.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            segment = Segment(word, doc, weights[word] * (1_000_000_000 * count // (1000 * count + norm[doc])), len(part))
            rows = []
            for i, query in enumerate(queries):
                least = int(best[i][-1]) if len(best[i]) == k else 1
                scores, found = segment.best(query, k, least)
                best[i] = -np.sort(-np.concatenate([best[i], scores]))[:k]
                rows.append((np.full(len(scores), i), found, scores))
            item, found, scores = (np.concatenate(x) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(item)), part.column("doc").combine_chunks().take(pa.array(found)), pa.array(scores)], ["item_id", "doc_id", "score"]
            )

    schema = f"item_id {item_type.simpleString()}, doc_id {docs.schema[doc_col].dataType.simpleString()}, score long"
    return (index if items else index.limit(0)).mapInArrow(hits, schema)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of the index in tables of about ``SEGMENT_POSTINGS`` postings."""
    held, size = [], 0
    for batch in batches:
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(batch.column("words")), 0).to_numpy())])
        for first, last in textbuf.slices(ends, SEGMENT_POSTINGS):
            held.append(batch.slice(first, last - first))
            size += ends[last] - ends[first]
            if size >= SEGMENT_POSTINGS // 2:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
