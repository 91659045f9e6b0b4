"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit one binary classifier on
byte trigrams tells the languages with a 1 from those with a 0. A text gets the
language whose codeword loses least against the classifiers' outputs, so a few wrong
bits do no harm. When the runner-up loses hardly more, the text counts as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit.llm import textbuf
from sevkit.session import ship_package

#: Hash bins for trigrams; the model has one weight for each bin and bit.
BINS = 1 << 12

#: Below this score the two nearest codewords fit almost equally well.
AMBIGUOUS = 0.05

UNDETERMINED = "und"
_ROWS = 1024

#: ASCII letters in lower case and all bytes of other characters; the rest reads as a space.
_LETTERS = textbuf.LOWER.copy()
_LETTERS[~textbuf.ALPHANUMERIC] = 32
_LETTERS[48:58] = 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` (languages x bits, of -1 and 1) and ``weights`` (bins x bits, in units of a typical text's output)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords for ``n`` languages: all ways to part them if few, else random ones that lie far apart."""
    if n <= 5:
        ways = np.arange(1, max(2, 1 << (n - 1)))
        return np.where((ways[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    rng, bits, best = np.random.default_rng(seed), 15 + 5 * int(np.ceil(np.log2(n))), None
    for _ in range(64):
        codes = np.where(rng.random((n, bits)).argsort(axis=0) < n // 2, 1.0, -1.0)
        apart = (bits - (codes @ codes.T - 2 * bits * np.eye(n)).max()) / 2
        if best is None or apart > best[0]:
            best = (apart, codes)
    return best[1]


def trigram_bins(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each trigram that lies within one text, and the index of its text."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x = _LETTERS[data].astype(np.uint32)
    codes = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
    bins = ((codes * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = (text_of[2:] == text_of[:-2]) & (codes != 0x202020)
    return bins[inside], text_of[2:][inside]


def _parts(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = textbuf.buffers(batch.column(text_col))
    for a, b in textbuf.slices(offsets):
        for first in range(a, b, _ROWS):
            last = min(b, first + _ROWS)
            yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        names, own = languages.dictionary.to_pylist(), np.asarray(languages.indices)
        for first, last, data, offsets in _parts(batch, "text"):
            bins, text_of = trigram_bins(data, offsets)
            for k in np.unique(own[first:last]):
                counts = np.bincount(bins[(own[first:last] == k)[text_of]], minlength=BINS)
                totals[names[k]] = totals.get(names[k], 0) + counts
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()), "bin": pa.array(seen, pa.int64()), "n": pa.array(counts[seen], pa.int64())})


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang); rows without a language or text teach nothing.

    Tasks count trigrams; the driver receives one sum for each language and bin.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("lang is not null and text is not null")
    sums = rows.mapInArrow(_count, "lang string, bin bigint, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BINS, 1)), np.zeros(1))
    counts = np.zeros((len(languages), BINS))
    counts[np.searchsorted(languages, sums["lang"]), sums["bin"]] = sums["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    high = shares.T @ (ones / np.maximum(ones.sum(axis=0), 1))
    low = shares.T @ (zeros / np.maximum(zeros.sum(axis=0), 1))
    weights = np.log(np.maximum(high, 1e-12)) - np.log(np.maximum(low, 1e-12))
    top, bottom = (high * weights).sum(axis=0), (low * weights).sum(axis=0)
    scale = np.maximum((top - bottom) / 2, 1e-9)  # a typical text of either side gives 1 or -1
    return LanguageModel(languages, codes, weights / scale, (top + bottom) / 2 / scale)


def decode(model: LanguageModel, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the codeword with the least loss for each row of outputs, and how clearly it wins (0 to 1)."""
    loss = np.stack([np.logaddexp(0, -3 * outputs * code).sum(axis=1) for code in model.codes], axis=1)
    best = loss.argmin(axis=1)
    if loss.shape[1] == 1:
        return best, np.ones(len(loss))
    two = np.partition(loss, 1, axis=1)
    return best, 1 - two[:, 0] / two[:, 1]


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str | Column] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with lang_pred, score (0 to 1) and ambiguous.

    A null text, or one without any letter, is ``und`` with score 0, and so is every text if
    the model knows no language. Columns of ``docs`` with these names give way to the new ones.
    """
    ship_package(docs.sparkSession)
    new = T.StructType().add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    kept = docs.select(*keep)
    kept = kept.drop(*new.names)
    rows = docs.select(*[c for c in keep if not isinstance(c, str) or c in kept.columns], F.col(text_col).alias("_text"))
    names = kept.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            for first, last, data, offsets in _parts(batch, "_text"):
                if not model.languages:
                    break
                n = last - first
                bins, text_of = trigram_bins(data, offsets)
                counts = np.bincount(text_of * BINS + bins, minlength=n * BINS).reshape(n, BINS).astype(np.float32)
                outputs = counts @ model.weights.astype(np.float32) / np.maximum(counts.sum(axis=1, keepdims=True), 1) - model.offsets
                best, score = decode(model, outputs)
                letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])[offsets]
                for k in np.flatnonzero(np.diff(letters) == 0):  # no ASCII letter: look at the characters
                    if not any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace"))):
                        best[k] = -1
                known = best >= 0
                languages[first:last][known] = np.array(model.languages, object)[best[known]]
                scores[first:last][known] = score[known]
            columns = {c: batch.column(c) for c in names}
            columns["lang_pred"], columns["score"] = pa.array(languages, pa.string()), pa.array(scores)
            columns["ambiguous"] = pa.array((scores < AMBIGUOUS) & (languages != UNDETERMINED))
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(predict, T.StructType([*kept.schema, *new]))
