"""Removing lines that repeat others, exactly or nearly, across a corpus.

Lines are compared without case and punctuation. Alike lines meet in joins on two kinds of keys:

* Sixteen MinHash keys of three words each, in which long words weigh more. Two lines
  with four fifths of this weight in common nearly always share a key; with half of it, about seven of eight pairs do.
* For lines of few words, the beginning and the end, up to nearly half of the line. Two such lines that differ in
  one place always share one of them.

An edit distance decides. Of each group of connected lines, the first occurrence stays.

The keys of all lines of a batch come from a few NumPy passes, and are shuffled once. Texts of lines are
read again for the pairs to compare, rather than stored.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevkit.llm import textbuf
from sevkit.llm.graph import connected_components
from sevkit.llm.tables import broadcast_if_small
from sevkit.session import cut_lineage, ship_package, stored_rows

SIMILARITY = 0.9

#: MinHash keys of a line, and the words in each.
KEYS, KEY_WORDS = 16, 3

#: Words up to which a line is also found by its beginning and end.
FEW_WORDS = 16

#: Lengths of beginnings and ends are powers of this; lines of similar length have one of two in common.
_STEP = 1.12

#: Scripts that put no spaces between words, as the names of their letters begin.
_UNSPACED = ("CJK UNIFIED", "CJK COMPATIBILITY IDEOGRAPH", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")

#: Kinds of characters.
_SPACE, _SYMBOL, _WORD, _DENSE = range(4)

#: Lines whose compared texts are sent to all tasks (8 bytes each), so that other lines are dropped before the shuffle.
_SENT_LINES = 1_000_000

#: Characters from which edit distances are counted on bits of whole lines, whose time grows far less with the length.
_LONG_LINE = 1000

_FACTORS = np.random.default_rng(16).integers(1, 1 << 63, KEYS * KEY_WORDS, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and hash code of every Unicode character."""
    kinds = np.full(0x110000, _SYMBOL, np.uint8)
    for c in map(chr, range(0x110000)):
        if unicodedata.category(c)[0] in "LMN":
            kinds[ord(c)] = _DENSE if unicodedata.name(c, "").startswith(_UNSPACED) else _WORD
        elif c.isspace():
            kinds[ord(c)] = _SPACE
    return kinds, textbuf.mix(np.arange(1, 0x110001, dtype=np.uint64))


@dataclass
class _Lines:
    """The normalised lines of some texts: letters in lower case and digits, single spaces for all else; a line
    without either stays as it is, trimmed."""

    chars: np.ndarray  # code points of all lines, each but the last ending in a line feed
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, joined: bytes) -> _Lines:
        kinds, _ = _characters()
        text = joined.decode("utf-8", "replace").lower()
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
        kind = kinds[chars]
        feeds = chars == 10
        line = np.cumsum(feeds)  # of a line feed: the next line
        keep = kind >= _WORD
        wordy = np.zeros((line[-1] if len(line) else 0) + 1, bool)
        wordy[line[keep]] = True
        solid = np.flatnonzero(keep | ((kind == _SYMBOL) & ~wordy[line]))
        # Between two such characters of a line, words have one space, and lines of symbols what stands there.
        gap = np.flatnonzero((np.diff(solid) > 1) & (line[solid[1:]] == line[solid[:-1]]))
        before, after = solid[gap] + 1, solid[gap + 1]
        spaced = wordy[line[before - 1]]
        chars[before[spaced]] = 32
        keep[solid] = True
        keep[before] = True
        for a, b in zip(before[~spaced], after[~spaced]):
            keep[a:b] = True
        chars = chars[keep | feeds]
        ends = np.append(np.flatnonzero(chars == 10), len(chars))
        return cls(chars, np.append(0, ends[:-1] + 1), ends)

    def texts(self) -> list[str]:
        return self.chars.tobytes().decode("utf-32-le").split("\n")

    def sums(self) -> np.ndarray:
        return textbuf.prefix_sums(self.chars, _characters()[1])

    def keys(self, sums: np.ndarray) -> np.ndarray:
        """A hash of each line."""
        return textbuf.span_hashes(sums, self.starts, self.ends)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word. Scripts without spaces count each two neighbouring letters as a word."""
        inside = (self.chars != 32) & (self.chars != 10)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        starts, ends = edges[::2], edges[1::2]
        dense = _characters()[0][self.chars] == _DENSE
        inner = np.flatnonzero(dense[1:] & dense[:-1]) + 1
        if len(inner):
            at = np.searchsorted(starts, inner)
            starts, ends = np.insert(starts, at, inner), np.insert(ends, at, 0)
            is_inner = np.isin(starts, inner)
            run = np.cumsum(~is_inner) - 1
            ends = np.where(np.append(is_inner[1:], False), np.append(starts[1:], 0) + 1, edges[1::2][run])
        return starts, ends

    def blocks(self, chosen: np.ndarray, sums: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """(line, block): each hash under which the lines ``chosen`` meet alike ones. They must not be empty."""
        starts, ends = self.words()
        first = np.searchsorted(starts, self.starts[chosen])
        n_words = np.searchsorted(starts, self.ends[chosen]) - first
        at = np.repeat(first - np.cumsum(n_words) + n_words, n_words) + np.arange(n_words.sum())
        starts, ends, heads = starts[at], ends[at], np.cumsum(n_words) - n_words
        h = textbuf.span_hashes(sums, starts, ends)
        share = 1.0 / (ends - starts) ** 2
        found = []
        for k in range(KEYS):
            block = np.full(len(chosen), k, np.uint64)
            for factor in _FACTORS[k * KEY_WORDS : (k + 1) * KEY_WORDS]:
                least = np.minimum.reduceat((h * factor) * share, heads)
                block = textbuf.mix(block ^ least.view(np.uint64)) + np.uint64(k)
            found.append((chosen, block))
        few = chosen[n_words <= FEW_WORDS]
        a, b = self.starts[few], self.ends[few]
        power = np.floor(np.log((b - a) * similarity / 2) / np.log(_STEP))
        for k in (0, 1):
            size = np.ceil(_STEP ** (power - k)).astype(np.int64)
            found.append((few, textbuf.span_hashes(sums, a, a + size)))
            found.append((few, ~textbuf.span_hashes(sums, b - size, b)))
        return np.concatenate([line for line, _ in found]), np.concatenate([block for _, block in found])


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, _Lines, np.ndarray]]:
    """Runs [first, last) of ``texts`` with their lines, and the number of lines in each text."""
    data, offsets = textbuf.buffers(texts)
    for first, last in textbuf.slices(offsets):
        parts = [data[offsets[i] : offsets[i + 1]].tobytes() for i in range(first, last)]
        yield first, last, _Lines.of(b"\n".join(parts)), np.array([part.count(b"\n") + 1 for part in parts])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's id, its number (that of its first line in the table's order) and the hashes of its lines, null for blank ones."""
    at = TaskContext.get().partitionId() << 40
    for batch in batches:
        for first, last, lines, counts in _slices(batch.column(1)):
            keys = pa.array(lines.keys(lines.sums()).view(np.int64), mask=lines.starts == lines.ends)
            ends = np.append(0, np.cumsum(counts))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys)
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(at + ends[:-1]), lists], ["doc_id", "row", "keys"])
            at += int(ends[-1])


def _distinct(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[tuple[_Lines, np.ndarray, np.ndarray, np.ndarray]]:
    """The lines in which a letter may differ, once for each task: all lines, their sums and hashes, and the chosen ones."""
    seen = np.zeros(0, np.uint64)
    for batch in batches:
        fresh = []
        for _, _, lines, _ in _slices(batch.column(0)):
            sums = lines.sums()
            keys = lines.keys(sums)
            _, chosen = np.unique(keys, return_index=True)
            chosen = chosen[(1 - similarity) * (lines.ends - lines.starts)[chosen] + 1e-9 >= 1]
            chosen = np.sort(chosen[~np.isin(keys[chosen], np.concatenate([seen, *fresh]))])
            if len(chosen):
                fresh.append(keys[chosen])
                yield lines, sums, keys, chosen
        seen = np.concatenate([seen, *fresh])


def line_keys(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(key, n, block) of the lines of ``texts``, a single column: hash, length, and each hash under which alike lines meet.

    A line that stands in several partitions comes once from each."""
    def blocks(batches):
        for lines, sums, keys, chosen in _distinct(batches, similarity):
            line, block = lines.blocks(chosen, sums, similarity)
            n = (lines.ends - lines.starts)[line].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(keys[line].view(np.int64)), pa.array(n), pa.array(block.view(np.int64))], ["key", "n", "block"])

    return texts.mapInArrow(blocks, "key long, n int, block long")


def within_edits(a: str | None, b: str | None, most: int) -> bool | None:
    """Whether at most ``most`` edits turn ``a`` into ``b``, which are not empty; null for nulls.

    Myers' method: the bits of two numbers tell where a column of the distance table rises and falls."""
    if a is None or b is None:
        return None
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, len(a) - 1
    rises, falls, edits = every, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same
        more, fewer = falls | (~(level | rises) & every), rises & level
        edits += (more >> last & 1) - (fewer >> last & 1)
        if edits - left > most:
            return False
        more, fewer, steady = more << 1 | 1, fewer << 1, same | falls
        rises, falls = (fewer | ~(steady | more)) & every, more & steady & every
    return edits <= most


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) of keys whose lines have an edit similarity of at least ``similarity``."""
    def lines_of(batches):
        for lines, _, keys, chosen in _distinct(batches, similarity):
            line = lines.texts()
            yield pa.RecordBatch.from_arrays([pa.array(keys[chosen].view(np.int64)), pa.array([line[i] for i in chosen], pa.string())], ["key", "line"])

    pairs = stored_rows(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    wanted = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), _SENT_LINES)
    found = stored_rows(texts.mapInArrow(lines_of, "key long, line string").join(wanted, "key", "left_semi").dropDuplicates(["key"]))
    side = lambda s: found.select(F.col("key").alias(s), F.col("line").alias(f"line_{s}"))
    most = f"cast((1 - {similarity}D) * greatest(length(line_a), length(line_b)) + 1e-9D as int)"
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("most", F.expr(most))
    is_long = F.greatest(F.length("line_a"), F.length("line_b")) >= _LONG_LINE
    of_long = F.udf(lambda a, b, most: within_edits(a, b, most), "boolean")(F.when(is_long, F.col("line_a")), F.when(is_long, F.col("line_b")), "most")
    of_short = F.when(~is_long, F.expr("levenshtein(line_a, line_b, most) >= 0"))
    return stored_rows(both.where(F.coalesce(of_short, of_long)).select("a", "b"))


def _links(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of hashes of lines that connect all lines which chains of alike lines connect.

    All lines of a block are first compared with one of them, then only those that are still apart.
    """
    block = Window.partitionBy("block")
    keyed = line_keys(texts, similarity).withColumns({"pivot": F.min(F.struct("key", "n")).over(block), "last": F.max("key").over(block)})
    keyed = stored_rows(keyed.where("pivot.key <> last").select("block", "key", "n", "pivot"))
    near = lambda x, y: F.least(x, y) + 1e-9 >= similarity * F.greatest(x, y)

    with_pivot = keyed.where("key <> pivot.key").where(near(F.col("n"), F.col("pivot.n")))
    first = _verified(with_pivot.select(F.col("pivot.key").alias("a"), F.col("key").alias("b")), texts, similarity)
    parts = connected_components(first).withColumnRenamed("node", "key")
    placed = keyed.drop("pivot").join(broadcast_if_small(parts, _SENT_LINES), "key", "left").withColumn("component", F.coalesce("component", "key"))
    apart = placed.groupBy("block").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    placed = stored_rows(placed.join(apart, "block").select("block", "key", "n", "component").distinct())
    rest = placed.alias("x").join(placed.alias("y"), "block").where(near(F.col("x.n"), F.col("y.n")))
    rest = rest.where("x.key < y.key and x.component <> y.component").select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
    return first.union(_verified(rest, texts, similarity))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines and ``repeats``, the numbers (from 0) of the lines that repeat an earlier one.

    Earlier means in the order of the table. Blank lines always stay. A null text has one empty line. Distinct lines are told apart by 64-bit hashes. Repeated rows lose all lines but the first row's.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored_rows(docs.select(F.col(id_col).alias("doc_id"), text_col).mapInArrow(_places, f"doc_id {id_type}, row long, keys array<long>"))
    groups = connected_components(_links(docs.select(text_col), similarity)).withColumnRenamed("node", "key")
    places = rows.select("row", F.posexplode("keys").alias("i", "key")).where("key is not null")
    places = places.join(broadcast_if_small(groups, _SENT_LINES), "key", "left").select("row", "i", F.coalesce("component", "key").alias("group"))
    at = F.col("row") + F.col("i")
    first = places.groupBy("group").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = places.join(first, "group").where(at > F.col("first")).groupBy("row").agg(F.sort_array(F.collect_list("i")).alias("repeats"))
    return rows.join(again, "row", "left").select(
        "doc_id", F.size("keys").cast("long").alias("n_lines"), F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))


def _lines(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("_lines", F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"))


def drop_lines(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeats`` (doc_id, repeats) numbers. Ids must be unique."""
    found = repeats.where(F.size("repeats") > 0).select(F.col("doc_id").alias("_id"), F.col("repeats").alias("_repeats"))
    kept = F.array_join(F.filter("_lines", lambda line, i: ~F.array_contains("_repeats", i)), "\n")
    joined = _lines(docs, text_col).join(found, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(text_col, F.when(F.col("_id").isNull(), F.col(text_col)).otherwise(kept)).select(*docs.columns)
