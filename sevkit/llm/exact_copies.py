"""Exact copies of whole texts, found by naming blocks instead of comparing hashes.

Texts are cut into blocks of a fixed size. The distinct blocks are sorted, and their
places are their names. Then the distinct pairs of neighbouring names are named in
the same way, until one name stands for each text. Two texts get the same name if and
only if they are equal. Names take part in joins as integers, so texts cross the network
once, and a text of any length becomes a few rows in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevkit.llm import textbuf
from sevkit.session import cut_lineage, ship_package

BLOCK_BYTES = 1024


def squeeze_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts with each run of white space replaced by one space, and their new offsets."""
    space = ~textbuf.NOT_SPACE[data]
    again = space.copy()
    again[1:] &= space[:-1]
    again[:1] = False
    again[offsets[offsets < len(data)]] = False
    kept = np.concatenate([[0], np.cumsum(~again)])
    return np.where(space, np.uint8(32), data)[~again], kept[offsets]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, memoryview]]:
    data, offsets = textbuf.buffers(batch.column("text"))
    for first, last in textbuf.slices(offsets):
        part, bounds = squeeze_spaces(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        view = memoryview(part)
        for k in range(last - first):
            yield first + k, view[bounds[k] : bounds[k + 1]]


def _cut(text: memoryview, size: int) -> list[memoryview]:
    """Blocks of ``size`` bytes, the last one shorter; an empty text is one empty block."""
    return [text[i : i + size] for i in range(0, max(1, len(text)), size)]


def _keys(blocks: list[memoryview] | list[bytes], salt: int) -> dict[str, pa.Array]:
    digests = b"".join(hashlib.blake2b(b, digest_size=16, salt=salt.to_bytes(8)).digest() for b in blocks)
    pairs = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return {"k1": pa.array(pairs[:, 0]), "k2": pa.array(pairs[:, 1])}


def _block_names(texts: DataFrame, size: int) -> tuple[DataFrame, int]:
    """(k1, k2, name) of each distinct block, and the salt of the digest (k1, k2).

    The digest only carries names back to the texts. It is checked against the sorted
    blocks and salted anew should two different blocks share one, so no collision remains.
    """
    salt = 0
    while True:

        def blocks(batches: Iterator[pa.RecordBatch], salt: int = salt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distinct = list({bytes(b) for _, text in _texts(batch) for b in _cut(text, size)})
                yield pa.RecordBatch.from_pydict({**_keys(distinct, salt), "block": pa.array(distinct, pa.binary())})

        distinct = texts.select("text").mapInArrow(blocks, "k1 bigint, k2 bigint, block binary").distinct()
        named = cut_lineage(_sorted_names(distinct, "block").select("k1", "k2", "name"))
        if named.groupBy("k1", "k2").count().where("count > 1").isEmpty():
            return named, salt
        salt += 1


def _sorted_names(distinct: DataFrame, *by: str) -> DataFrame:
    """``distinct`` with ``name``: partition and place of each row in it once sorted."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts that differ only in runs of white space are equal; null equals an empty text.
    Of equal texts the row with the smallest id stays, one with an id before one without.
    If rows repeat an id and its text, one of them stays. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    named, salt = _block_names(texts, block_bytes)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, counts, shas = [], [], []
            for _, text in _texts(batch):
                own = _cut(text, block_bytes)
                blocks += own
                counts.append(len(own))
                shas.append(hashlib.sha256(text).hexdigest())
            n = np.array(counts, np.int64)
            text_of = np.repeat(np.arange(len(n)), n)
            pos = np.arange(len(text_of)) - np.repeat(np.cumsum(n) - n, n)
            first = pa.array(np.where(pos == 0, text_of, 0), mask=pos > 0)  # ids and digests stand with the first block
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row").take(pa.array(text_of)), "last": pa.array(n[text_of] - 1), "pos": pa.array(pos),
                "doc_id": batch.column("doc_id").take(first), "sha": pa.array(shas, pa.string()).take(first), **_keys(blocks, salt),
            })

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = texts.mapInArrow(occurrences, f"row bigint, last bigint, pos bigint, doc_id {id_type}, sha string, k1 bigint, k2 bigint")
    rows = cut_lineage(rows.join(named, ["k1", "k2"]).drop("k1", "k2"))
    level, parts = 0, rows.select("row", "last", "pos", "name")
    done = []
    while True:
        done.append(parts.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
        parts = parts.where("last > 0")
        if parts.isEmpty():
            break
        pairs = parts.groupBy("row", F.shiftright("last", 1).alias("last"), F.shiftright("pos", 1).alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = cut_lineage(pairs)
        names = cut_lineage(_sorted_names(pairs.select("left", "right").distinct(), "left", "right"))
        parts = cut_lineage(pairs.join(names, ["left", "right"]).select("row", "last", "pos", "name"))
        level += 1
    identity = done[0]
    for more in done[1:]:
        identity = identity.union(more)
    whole = cut_lineage(rows.where("pos = 0").select("row", "doc_id", "sha").join(identity, "row"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    groups = whole.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    return whole.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256"),
    )
