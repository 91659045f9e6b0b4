"""Sums over the rows of all open nodes of many trees, for the search of their best splits.

A task adds up its own rows in NumPy, for every tree they belong to, before anything is shuffled. What
is shuffled therefore grows with the nodes and the ranges of their values, not with rows times trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevkit.operators.membership import OPEN, NodeIndex, entries
from sevkit.session import ship_package

#: Entries that are added up at once, and rows of sums that a task keeps before it merges them.
CHUNK_ENTRIES, KEPT_SUMS = 1_000_000, 1_000_000

#: Position that stands for the whole node instead of a feature.
WHOLE = -1


class NodeSums:
    """Sums for each open node of ``packed`` (see ``membership``), by ranges and by values of its features.

    ``target`` is the column to sum or, with ``classes``, the class that weights are summed for. ``edges``
    cuts each feature into ranges."""

    def __init__(self, packed: DataFrame, features: Sequence[str], target: str, classes: Sequence[int], edges: dict[str, list[float]] | None):
        self.packed, self.features, self.target, self.classes = packed, list(features), target, list(classes)
        self.edges = [np.array((edges or {}).get(f, []), dtype=float) for f in features]
        self.stats = [f"_c{i}" for i in range(len(classes))] if classes else ["_s"]
        ship_package(packed.sparkSession)

    def by_range(self, ranges: bool = True) -> DataFrame:
        """key, node, fpos, _b, the sums, the smallest value ``_bmin`` and the extremes of the target. Rows
        with fpos ``WHOLE`` sum whole nodes, with the squares of the target in ``_ss``; without ``ranges`` there are no others."""
        how = {"_n": "sum", "_k": "sum", **dict.fromkeys(self.stats, "sum"), "_bmin": "min"}
        if not self.classes:
            how |= {"_ss": "sum", "_ylo": "min", "_yhi": "max"}
        return self._summed(["key", "node", "fpos", "_b"], how, _range_sums, self.edges, ranges)

    def by_value(self, wanted: DataFrame | None = None) -> DataFrame:
        """key, node, fpos, _b, value and the sums, for the ranges ``wanted`` (key, node, fpos, _b) or for all."""
        how = {"_n": "sum", "_k": "sum", **dict.fromkeys(self.stats, "sum")}
        frame = None if wanted is None else wanted.toPandas()
        return self._summed(["key", "node", "fpos", "_b", "value"], how, _value_sums, self.edges, frame)

    def _summed(self, by: list[str], how: dict[str, str], sums, *args) -> DataFrame:
        features, target, classes = self.features, self.target, self.classes
        types = {"key": self.packed.schema["key"].dataType.elementType.simpleString(), "node": "bigint", "fpos": "int", "_b": "int", "_k": "bigint"}
        names = [*by, *how]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept: list[pa.Table] = []
            for chunk in _chunks(batches, features, target):
                kept += [pa.table(part).select(names) for part in sums(chunk, classes, *args)]
                if sum(len(t) for t in kept) > KEPT_SUMS:
                    kept = [_merged(kept, by, how)]
                    if len(kept[0]) > KEPT_SUMS // 2:
                        yield from kept.pop().to_batches(max_chunksize=100_000)
            if kept:
                yield from _merged(kept, by, how).to_batches(max_chunksize=100_000)

        rows = self.packed.select("key", "node", "w", "c", "state", *features, target)
        parts = rows.mapInArrow(run, ", ".join(f"{name} {types.get(name, 'double')}" for name in names))
        return parts.groupBy(*by).agg(*[getattr(F, how[name])(name).alias(name) for name in how])


def _merged(tables: list[pa.Table], by: list[str], how: dict[str, str]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(by, use_threads=False).aggregate(list(how.items()))
    return summed.select([*by, *[f"{name}_{step}" for name, step in how.items()]]).rename_columns([*by, *how])


def _chunks(batches: Iterator[pa.RecordBatch], features: list[str], target: str) -> Iterator[dict[str, np.ndarray]]:
    """The open entries that train, many at a time: key, node, w, c and ``row``, their place in ``x`` and ``y``."""
    parts: list[dict[str, np.ndarray]] = []
    size = rows = 0
    for batch in batches:
        entry = entries(batch, ("w", "c", "node", "state"))
        here = np.flatnonzero((entry.pop("state") == OPEN) & (entry["w"] > 0))
        part = {name: values[here] for name, values in entry.items()}
        part["row"] += rows
        part["x"] = np.stack([batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in features], axis=1)
        part["y"] = batch.column(target).to_numpy(zero_copy_only=False)
        parts.append(part)
        size, rows = size + len(here), rows + len(batch)
        if size >= CHUNK_ENTRIES:
            yield {name: np.concatenate([p[name] for p in parts]) for name in part}
            parts, size, rows = [], 0, 0
    if size:
        yield {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _nodes(chunk: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each entry's node, and the key and node behind each number."""
    key, keys = pd.factorize(chunk["key"])
    node, nodes = pd.factorize(chunk["node"])
    at, places = pd.factorize(key.astype(np.int64) * len(nodes) + node)
    return at, keys[places // len(nodes)], nodes[places % len(nodes)]


def _range_sums(chunk: dict[str, np.ndarray], classes: list[int], edges: list[np.ndarray], ranges: bool) -> Iterator[dict]:
    at, keys, nodes = _nodes(chunk)
    w, c, row = chunk["w"], chunk["c"], chunk["row"]
    y = chunk["y"][row]
    wy = None if classes else w * y
    for f in range(WHOLE, len(edges) if ranges else 0):
        if f == WHOLE:
            width, cell, x = 1, at, None
        else:
            width, x = len(edges[f]) + 1, chunk["x"][:, f]
            cell = at * width + np.searchsorted(edges[f], x, side="right")[row]
            x = x[row]
        found = np.flatnonzero(np.bincount(cell, minlength=len(keys) * width))
        add = lambda values: np.bincount(cell, values, len(keys) * width)[found]

        def extreme(ufunc, values, start):
            out = np.full(len(keys) * width, start)
            ufunc.at(out, cell, values)
            return out[found]

        sums = {"key": keys[found // width], "node": nodes[found // width], "fpos": np.full(len(found), f, np.int32),
                "_b": (found % width).astype(np.int32), "_n": add(w), "_k": np.rint(add(c)).astype(np.int64),
                "_bmin": np.zeros(len(found)) if x is None else extreme(np.minimum, x, np.inf)}
        if classes:
            sums |= {f"_c{i}": add(np.where(y == label, w, 0.0)) for i, label in enumerate(classes)}
        else:
            sums |= {"_s": add(wy), "_ss": add(wy * y), "_ylo": extreme(np.minimum, y, np.inf), "_yhi": extreme(np.maximum, y, -np.inf)}
        yield sums


def _value_sums(chunk: dict[str, np.ndarray], classes: list[int], edges: list[np.ndarray], wanted: pd.DataFrame | None) -> Iterator[dict]:
    at, keys, nodes = _nodes(chunk)
    if wanted is not None:
        index = NodeIndex(wanted[["key", "node"]].drop_duplicates())
        place = index.find(keys, nodes)
    for f, cuts in enumerate(edges):
        ranges = np.searchsorted(cuts, chunk["x"][:, f], side="right")
        if wanted is None:
            here = np.arange(len(at))
        else:
            part = wanted[wanted["fpos"] == f]
            open_ = np.zeros((len(index.place) + 1, len(cuts) + 1), bool)  # the last row stands for nodes that are not wanted
            open_[index.find(part["key"].to_numpy(), part["node"].to_numpy()), part["_b"].to_numpy()] = True
            here = np.flatnonzero(open_[place[at], ranges[chunk["row"]]])
        row, node, w = chunk["row"][here], at[here], chunk["w"][here]
        y = chunk["y"][row]
        sums = {"key": keys[node], "node": nodes[node], "fpos": np.full(len(here), f, np.int32), "_b": ranges[row].astype(np.int32),
                "value": chunk["x"][row, f], "_n": w, "_k": chunk["c"][here]}
        yield sums | ({f"_c{i}": np.where(y == label, w, 0.0) for i, label in enumerate(classes)} if classes else {"_s": w * y})
