"""Removing long passages that stand more than once in a corpus, byte by byte.

A place in a text is the start of a repeat if the ``length`` bytes from there on also stand
elsewhere. In suffix order, cut off at that depth, equal strings are neighbours: the
smallest position among them is the earlier match of all others, which is what a
longest-previous-factor array tells. A corpus has as many suffixes as bytes, so only a few take part:

1. Of any 96 starts in a row, the one with the smallest hash is an anchor. Equal strings have equal
   anchors, so a repeat holds an anchor whose following 305 bytes repeat too.
2. Each such anchor stands for a run of starts. If the whole run and what follows it repeat, every
   start in it does. So does most of any long repeat.
3. The other runs, at the borders of repeats, are compared start by start with one copy of each
   different run around the same anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevkit.llm import textbuf
from sevkit.llm.tables import stored_by
from sevkit.session import cut_lineage, ship_package

REPEAT_BYTES = 400
_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor with the run of starts [low, high] that it stands for, in order; positions in ``data``."""
    width, n = _width(length), len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    grams = np.ndarray((n - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    keys = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max)
    keys[: n - 7] = ((grams * _MIX) >> np.uint64(32) << np.uint64(32)) | np.arange(n - 7, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    valid = np.zeros(n + 1, np.int32)
    whole = np.diff(offsets) >= length
    np.add.at(valid, offsets[:-1][whole], 1)
    np.add.at(valid, offsets[1:][whole] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid) > 0)
    chosen = (np.minimum(behind[starts], ahead[starts + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]])) if len(starts) else starts
    return chosen[heads], starts[heads], starts[np.append(heads[1:], len(starts)) - 1] if len(starts) else starts


def _width(length: int) -> int:
    return max(1, min(96, length // 3))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = textbuf.buffers(batch.column("text"))
    for first, last in textbuf.slices(offsets):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def _table(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], list(names))


def _anchors(length: int) -> Callable:
    """(row, at, name) of every anchor; the name is a hash of the bytes that follow it in any repeat."""
    depth = length - _width(length) + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = np.asarray(batch.column("row")), []
            for first, _, data, offsets in _slices(batch):
                anchors, _, _ = anchor_runs(data, offsets, length)
                text_of = np.searchsorted(offsets, anchors, side="right") - 1
                parts.append((rows[first + text_of], anchors - offsets[text_of], textbuf.span_hashes(textbuf.prefix_sums(data), anchors, anchors + depth)))
            yield _table(parts, ("row", "at", "name"))

    return find


def _runs(length: int) -> Callable:
    """(row, low, high, anchor, content) of the run of starts of each anchor in ``marks``: where it lies, and
    hashes of what follows the anchor and of all bytes in strings that start in the run."""
    depth = length - _width(length) + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks, parts = np.asarray(batch.column("row")), _positions(batch, "marks"), []
            for first, last, data, offsets in _slices(batch):
                anchors, low, high = anchor_runs(data, offsets, length)
                own = np.isin(anchors, _placed(marks, first, last, offsets))
                anchors, low, high = anchors[own], low[own], high[own]
                text_of, sums = np.searchsorted(offsets, low, side="right") - 1, textbuf.prefix_sums(data)
                parts.append((
                    rows[first + text_of], low - offsets[text_of], high - offsets[text_of],
                    textbuf.span_hashes(sums, anchors, anchors + depth), textbuf.span_hashes(sums, low, high + length),
                ))
            yield _table(parts, ("row", "low", "high", "anchor", "content"))

    return find


def _starts(length: int) -> Callable:
    """(row, at, name) of every start in the runs [low, high] that ``lows`` and ``highs`` list."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lows, highs, parts = np.asarray(batch.column("row")), _positions(batch, "lows"), _positions(batch, "highs"), []
            for first, last, data, offsets in _slices(batch):
                low, high = (_placed(x, first, last, offsets) for x in (lows, highs))
                sizes = high - low + 1
                at = np.repeat(low, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                text_of = np.searchsorted(offsets, at, side="right") - 1
                parts.append((rows[first + text_of], at - offsets[text_of], textbuf.span_hashes(textbuf.prefix_sums(data), at, at + length)))
            yield _table(parts, ("row", "at", "name"))

    return find


def _positions(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column of position lists as one array with offsets; null is an empty list."""
    lists = batch.column(name)
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    return np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(sizes)])


def _placed(lists: tuple[np.ndarray, np.ndarray], first: int, last: int, offsets: np.ndarray) -> np.ndarray:
    """The listed positions of the texts [first, last) as positions in their slice."""
    values, ends = lists
    return values[ends[first] : ends[last]] + np.repeat(offsets[:-1], np.diff(ends[first : last + 1]))


def _repeated(places: DataFrame, keep_first: bool) -> DataFrame:
    """The (row, at) of ``places`` whose name also stands elsewhere; with ``keep_first``, only
    those with an earlier match. A name in very many places is summed in each task first."""
    first = [F.min(F.struct("row", "at")).alias("first")] if keep_first else []
    names = places.groupBy("name").agg(F.count("*").alias("n"), *first).where("n > 1")
    both = places.join(names, "name")
    return (both.where(F.struct("row", "at") != F.col("first")) if keep_first else both).select("row", "at")


def _lists(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy("row").agg(F.collect_list("at").alias(name))


def _without_repeats(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, out = _positions(batch, "known"), []
            for first, last, data, offsets in _slices(batch):
                edges = np.zeros(len(data) + 1, np.int32)
                at = _placed(known, first, last, offsets)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                for k in range(last - first):
                    own = gone[offsets[k] : offsets[k + 1]]
                    borders = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                    kept = data[offsets[k] : offsets[k + 1]][~own].tobytes()
                    out.append((len(own), [[int(a), int(b)] for a, b in zip(borders[::2], borders[1::2])], hashlib.sha256(kept).hexdigest(), kept))
            n, spans, sha, kept = (list(x) for x in zip(*out)) if out else ([], [], [], [])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(n, pa.int64()), "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                "kept_sha256": pa.array(sha, pa.string()), "kept": pa.array(kept, pa.binary()),
            })

    return remove


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES, keep_first: bool = True
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, the removed byte ranges ``spans``, and ``kept``, the bytes that stay, with their SHA-256.

    A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere in any text, overlaps included;
    with ``keep_first``, the earliest of equal strings stays. Strings are judged on the input and never reach
    from one text into the next. They are compared by 64-bit hashes. Null counts as empty; shorter texts stay whole. Repeated rows are
    repeats of one another, but with ``keep_first`` those that are equal in id and text keep the same bytes.
    """
    ship_package(docs.sparkSession)
    place = "row bigint, at bigint, name bigint"
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    anchors = texts.select("row", "text").mapInArrow(_anchors(length), place)
    marks = _lists(_repeated(anchors, False), "marks")
    texts = stored_by(texts.join(marks, "row", "left"), "row")  # from here on, only positions move
    marked = texts.where("marks is not null").select("row", "text", "marks")
    runs = cut_lineage(marked.mapInArrow(_runs(length), "row bigint, low bigint, high bigint, anchor bigint, content bigint"))

    # Equal runs repeat each other from end to end. The first one stands for all.
    kinds = runs.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min("row").alias("row"))
    kinds = runs.join(kinds, ["anchor", "content", "row"]).groupBy("anchor", "content", "row", "n")
    kinds = cut_lineage(kinds.agg(F.min("low").alias("low"), F.min("high").alias("high")))
    first = kinds.where("n > 1").select("anchor", "content", F.col("row").alias("r"), F.col("low").alias("l"))
    copies = runs.join(first, ["anchor", "content"])
    if keep_first:
        copies = copies.where("row <> r or low <> l")
    whole = copies.groupBy("row").agg(F.concat(F.collect_list("low"), F.collect_list("high")).alias("known"))

    # Where runs around one anchor differ, one of each kind is compared start by start.
    differ = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    differ = differ.where("kinds > 1 or least > 1" if keep_first else "kinds > 1 and least = 1")
    open_ = kinds.join(differ, "anchor").groupBy("row").agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
    starts = cut_lineage(marked.drop("marks").join(open_, "row").mapInArrow(_starts(length), place))
    both = whole.union(_lists(_repeated(starts, keep_first), "known"))
    known = both.groupBy("row").agg(F.flatten(F.collect_list("known")).alias("known"))
    return texts.join(known, "row", "left").select("doc_id", "text", "known").mapInArrow(
        _without_repeats(length), f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, spans array<array<bigint>>, kept_sha256 string, kept binary"
    )
