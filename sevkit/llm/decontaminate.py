"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Benchmark texts and documents are normalised alike: words of lower-case letters and
digits, one space between them. Each run of ten words of a benchmark item is a pattern.
The automaton holds the patterns of all items, reads each document once and reports every
one that occurs, at word borders only. Word positions lead back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit.llm import textbuf
from sevkit.session import ship_package

WINDOW_WORDS = 10

#: Characters of benchmark text in one automaton (some hundred MB of memory in a task);
#: a larger benchmark is searched in several passes over the same rows.
AUTOMATON_CHARS = 4_000_000


_FINDINGS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
])
_LISTS = {"items": pa.list_(pa.string()), "spans": pa.list_(pa.list_(pa.int64()))}


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one line, one character a byte: lower-case words with a space on either side and
    one more between texts, so that no pattern reaches from one into the next.

    Also the place of each word in the line, its start and end in ``data``, and each text's first word.
    """
    starts, ends, heads = textbuf.word_bounds(data, offsets, textbuf.ALPHANUMERIC)
    lengths = ends - starts
    text_of = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
    before = np.cumsum(lengths) - lengths
    at = before + np.arange(len(starts)) + text_of + 1
    line = np.full(int(at[-1] + lengths[-1]) + 1 if len(at) else 1, 32, np.uint8)
    letters = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
    line[np.repeat(at, lengths) + letters] = textbuf.LOWER[data[np.repeat(starts, lengths) + letters]]
    return line.tobytes().decode("latin-1"), at, starts, ends, heads


def build_automaton(items: Sequence[tuple[str, str | None]], size: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """An automaton over each run of ``size`` words of each item (id, text); a shorter text is one run."""
    owners: dict[str, set[str]] = defaultdict(set)
    for item, text in items:
        # Only spaces part words: other characters of the line are single bytes, some of which count as white space.
        words = [w for w in normalise(*textbuf.buffers(pa.array([text], pa.string())))[0].split(" ") if w]
        for i in range(max(min(len(words), 1), len(words) - size + 1)):
            owners[f" {' '.join(words[i : i + size])} "].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (len(pattern), pattern.count(" ") - 1, sorted(ids)))
    automaton.make_automaton()
    return automaton


def _findings(data: np.ndarray, offsets: np.ndarray, automaton: ahocorasick.Automaton) -> Iterator[tuple]:
    """(n_words, items, hit words as runs of [first, end), their byte spans) of each text."""
    line, at, starts, ends, heads = normalise(data, offsets)
    covered = np.zeros(len(starts) + 1, np.int32)
    items: dict[int, set[str]] = defaultdict(set)
    if len(automaton) and len(starts):
        for last, (length, words, ids) in automaton.iter(line):
            word = int(np.searchsorted(at, last - length + 2))
            covered[word] += 1
            covered[word + words] -= 1
            items[int(np.searchsorted(heads, word, side="right")) - 1].update(ids)
    hit = np.cumsum(covered[:-1]) > 0
    for k in range(len(heads) - 1):
        spans, n_hit = [], 0
        if k in items:
            own = np.concatenate([[False], hit[heads[k] : heads[k + 1]], [False]])
            edges = np.flatnonzero(own[1:] != own[:-1]) + heads[k]
            n_hit = int(own.sum())
            spans = [[int(starts[a] - offsets[k]), int(ends[b - 1] - offsets[k])] for a, b in zip(edges[::2], edges[1::2])]
        yield int(heads[k + 1] - heads[k]), n_hit, sorted(items.get(k, ())), spans


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), size: int = WINDOW_WORDS,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The columns ``keep`` of each row of ``docs`` and what it holds of the benchmark.

    n_words; n_hit, the words inside any occurrence of a run of ``size`` item words (all words of a
    shorter item); items, the sorted ids of the items that occur; spans, the byte ranges [start, end) of the hit
    words in the original UTF-8 text. Null texts have no words, and items without words never occur. Items
    that share an id count as one; a null id reads as empty. Columns of ``docs`` that bear one of these names
    give way to the new ones.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // AUTOMATON_CHARS
    names = [f.name for f in _FINDINGS]
    keep = [c for c in keep if c not in names]
    kind = docs.schema
    for k in range(passes):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()]
        found = [*names] if k else []
        columns = list(dict.fromkeys([*keep, *([text_col] if k < passes - 1 else []), *names]))
        docs = docs.select(*dict.fromkeys([*keep, text_col, *found]))
        schema = T.StructType([*(kind[c] for c in columns if c not in names), *_FINDINGS])
        docs = docs.mapInArrow(_scanner(part, size, text_col, columns), schema)
    return docs


def _scanner(items: list[tuple[str, str | None]], size: int, text_col: str, columns: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items, size)
        for batch in batches:
            data, offsets = textbuf.buffers(batch.column(text_col))
            rows = [
                row for first, last in textbuf.slices(offsets)
                for row in _findings(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], automaton)
            ]
            n_words, n_hit, found, spans = (list(x) for x in zip(*rows)) if rows else ([], [], [], [])
            if "spans" in batch.schema.names:  # an earlier pass searched for other items
                found = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), found)]
                spans = [_joined(a + b) for a, b in zip(batch.column("spans").to_pylist(), spans)]
                n_hit = [_words_in(data[offsets[i] : offsets[i + 1]], s) for i, s in enumerate(spans)]
            new = {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                   "items": pa.array(found, _LISTS["items"]), "spans": pa.array(spans, _LISTS["spans"])}
            yield pa.RecordBatch.from_pydict({c: new[c] if c in new else batch.column(c) for c in columns})

    return scan


def _joined(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _words_in(data: np.ndarray, spans: list[list[int]]) -> int:
    return sum(len(textbuf.word_bounds(data[a:b], np.array([0, b - a]), textbuf.ALPHANUMERIC)[0]) for a, b in spans)
