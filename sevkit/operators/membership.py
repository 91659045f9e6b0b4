"""Observations that take part in many trees, each stored once.

A forest, a cross-validation or a learning curve fits many trees on overlapping rows. Instead of a
copy for each tree, an observation carries arrays with one entry for each tree it belongs to: the tree's
``key``, its weight ``w`` and row count ``c`` there, the ``node`` it has reached, that node's ``depth``, and a ``state``.
All but the keys are stored as bytes, which Spark hands to the tasks and writes as a whole.
Entries are unpacked only into sums that are combined before a shuffle, and at last into the tasks that finish small subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit.session import ship_package

ENTRY = {"w": np.float64, "c": np.int64, "node": np.int64, "depth": np.int32, "state": np.int8}

#: Rows that entries are unpacked into at once.
BATCH_ROWS = 100_000

#: States of an entry: its node may still split, is a leaf, or is finished within a task.
OPEN, LEAF, LOCAL = 0, 1, 2

#: Splits that one pass over the rows applies; a node takes about 60 bytes in each task.
PASS_SPLITS = 100_000


def trained(trees: Column) -> Column:
    """The number of ``trees``, an array of (key, w), that an observation trains."""
    return F.size(F.filter(trees, lambda t: t["w"] > 0))


def pack(rows: DataFrame, trees: Column, count: str = "w") -> DataFrame:
    """``rows`` with the arrays of observations at the roots of ``trees``, an array of (key, w) and, for row
    counts that differ from weights, the field ``count``."""
    own = [c for c in rows.columns if c != "trees"]
    field = lambda name, kind: F.transform(trees, lambda t: t[name].cast(kind))
    arrays = rows.select(*own, F.transform(trees, lambda t: t["key"]).alias("key"), field("w", "double").alias("w"), field(count, "long").alias("c"))
    schema = T.StructType([*arrays.select(*own, "key").schema, *[T.StructField(name, T.BinaryType()) for name in ENTRY]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("key").offsets.to_numpy()
            entry = {name: batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("w", "c")}
            size = offsets[-1] - offsets[0]
            entry |= {"node": np.ones(size), "depth": np.zeros(size), "state": np.full(size, OPEN)}
            yield with_entries(batch, entry, schema.names)

    ship_package(rows.sparkSession)
    return arrays.mapInArrow(run, schema)


def entries(batch: pa.RecordBatch, names: Sequence[str] = tuple(ENTRY)) -> dict[str, np.ndarray]:
    """The entries of all rows of ``batch`` one after the other: ``row``, their place in it, ``key`` and the arrays ``names``."""
    keys = batch.column("key")
    offsets = keys.offsets.to_numpy()
    out = {"row": np.repeat(np.arange(len(batch)), np.diff(offsets)), "key": keys.flatten().to_numpy(zero_copy_only=False)}
    for name in names:
        column = batch.column(name)
        first = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
        data = column.buffers()[2]
        out[name] = np.frombuffer(data, ENTRY[name], len(out["row"]), first) if len(out["row"]) else np.zeros(0, ENTRY[name])
    return out


def with_entries(batch: pa.RecordBatch, entry: dict[str, np.ndarray], names: Sequence[str]) -> pa.RecordBatch:
    """The columns ``names`` of ``batch``, with the arrays of ``entry``."""
    offsets = batch.column("key").offsets.to_numpy()
    columns = {name: batch.column(name) for name in names if name not in entry}
    for name, values in entry.items():
        data = np.ascontiguousarray(values, ENTRY[name])
        ends = ((offsets - offsets[0]) * data.itemsize).astype(np.int32)
        columns[name] = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.RecordBatch.from_pydict({name: columns[name] for name in names})


def unpacked(packed: DataFrame, state: int, columns: Sequence[str], held_out: bool = False) -> DataFrame:
    """One row for each entry in ``state``, with some ``columns`` of its observation; with ``held_out``, entries of weight 0 alone."""
    key = packed.schema["key"].dataType.elementType
    kinds = {"w": T.DoubleType(), "c": T.LongType(), "node": T.LongType(), "depth": T.IntegerType()}
    schema = T.StructType([*packed.select(*columns).schema, T.StructField("key", key), *[T.StructField(n, t) for n, t in kinds.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry = entries(batch)
            here = np.flatnonzero((entry["state"] == state) & ((entry["w"] == 0) | (not held_out)))
            for at in (here[i : i + BATCH_ROWS] for i in range(0, len(here), BATCH_ROWS)):
                row = pa.array(entry["row"][at])
                yield pa.RecordBatch.from_pydict(
                    {c: batch.column(c).take(row) for c in columns} | {"key": batch.column("key").flatten().take(pa.array(at))}
                    | {name: pa.array(entry[name][at]) for name in kinds})

    return packed.select(*columns, "key", *ENTRY).mapInArrow(run, schema)


class NodeIndex:
    """Rows about nodes, such as the splits of one level, found by tree and node."""

    def __init__(self, frame: pd.DataFrame):
        self.keys, key = np.unique(frame["key"].to_numpy(), return_inverse=True)
        self.nodes, node = np.unique(frame["node"].to_numpy(), return_inverse=True)
        place = key * len(self.nodes) + node
        order = np.argsort(place)
        self.place = place[order]
        self.columns = {name: frame[name].to_numpy()[order] for name in frame.columns}

    def find(self, keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The position of each node's row, -1 if it has none."""
        if not len(self.place):
            return np.full(len(keys), -1)
        key = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        node = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        place = key * len(self.nodes) + node
        at = np.minimum(np.searchsorted(self.place, place), len(self.place) - 1)
        return np.where((self.keys[key] == keys) & (self.nodes[node] == nodes) & (self.place[at] == place), at, -1)


def route(packed: DataFrame, splits: DataFrame, n_splits: int, features: Sequence[str], depth: int, local_rows: int, local_share: float) -> DataFrame:
    """``packed`` with each open entry of level ``depth`` moved to a child, or marked as a leaf where its node has no split.

    ``splits``: key, node, fpos, threshold, left, lrows, rrows and root_c, the rows of the tree. Rows go left
    when value <= threshold, else right. Children of at most ``local_rows`` rows and that share of
    their tree's are left to a task. Nothing is shuffled.
    """
    ship_package(packed.sparkSession)
    passes = 1 + n_splits // PASS_SPLITS
    for i in range(passes):
        part = splits.where(F.pmod(F.xxhash64("key", "node"), F.lit(passes)) == i) if passes > 1 else splits
        step = _step(part.toPandas(), list(features), depth, local_rows, local_share, last=i == passes - 1)
        packed = packed.mapInArrow(step, packed.schema)
    return packed


def _step(frame: pd.DataFrame, features: list[str], depth: int, local_rows: int, local_share: float, last: bool):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = NodeIndex(frame)
        split = splits.columns
        for batch in batches:
            entry = entries(batch)
            here = np.flatnonzero((entry["state"] == OPEN) & (entry["depth"] == depth))
            at = splits.find(entry["key"][here], entry["node"][here])
            node, level, state = (entry[name].copy() for name in ("node", "depth", "state"))
            if last:
                state[here[at < 0]] = LEAF
            here, at = here[at >= 0], at[at >= 0]
            if len(here):
                x = np.stack([batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in features], axis=1)
                left = x[entry["row"][here], split["fpos"][at]] <= split["threshold"][at]
                rows = np.where(left, split["lrows"][at], split["rrows"][at])
                node[here] = split["left"][at] + ~left
                level[here] = depth + 1
                state[here] = np.where((rows <= local_rows) & (rows <= split["root_c"][at] * local_share), LOCAL, OPEN)
            yield with_entries(batch, {"node": node, "depth": level, "state": state}, batch.schema.names)

    return step
