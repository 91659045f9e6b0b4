"""Shapley values of any model on tables with many features.

A feature's value is what it adds to the model's output when features are switched one after another
from a background row to the explained one, averaged over orders. With many features not every order can be tried. Here each
background row gets drawn orders, and each of them is also run backwards: that makes the average exact where features act in pairs at
most, and cancels much of the sampling error elsewhere. The values of a row always add up to its output less the background's mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sevkit.session import ship_package

#: Background rows that are sent to every task; more would only refine their mean.
MAX_BACKGROUND = 1_000

#: Numbers that the model gets at once: a quarter of a megabyte, which stays in a core's cache.
CALL_CELLS = 1 << 15


def sampled_shap(predict: Callable[[np.ndarray], np.ndarray], x: np.ndarray, background: np.ndarray, orders: int = 1, seed: int = 42) -> np.ndarray:
    """Shapley values (rows, features) of ``predict``, which takes rows of features, with ``orders`` drawn for each background row."""
    n, d = background.shape
    rng, out = np.random.default_rng(seed), np.zeros(x.shape)
    said, few = np.empty((n, d + 1)), max(1, CALL_CELLS // (d * (d + 1)))
    base = np.ascontiguousarray(background.T)[:, :, None]
    for _ in range(orders):
        turn = np.argsort(rng.random((n, d)), axis=1)  # when each feature is switched
        for place in (turn, d - 1 - turn):
            switched = np.ascontiguousarray(place.T)[:, :, None] < np.arange(d + 1)  # features first, so that long runs are copied
            for i, row in enumerate(x):
                for start in range(0, n, few):
                    at = slice(start, start + few)
                    mixed = np.where(switched[:, at], row[:, None, None], base[:, at])
                    said[at] = predict(mixed.reshape(d, -1).T).reshape(-1, d + 1)
                out[i] += np.take_along_axis(np.diff(said, axis=1), place, axis=1).mean(axis=0)
    return out / (2 * orders)


def explain_rows(
    rows: DataFrame, background: DataFrame, predict: Callable[[np.ndarray], np.ndarray], orders: int = 1, seed: int = 42,
    id_col: str = "id", features_col: str = "features",
) -> DataFrame:
    """(id, feature, shap_value) of each row and feature, counted from 1. Features are an array of
    numbers, equally many in all rows and without nulls. Without background rows there is nothing to compare with, and no result."""
    found = background.select(features_col).limit(MAX_BACKGROUND + 1).collect()
    if len(found) > MAX_BACKGROUND:
        raise ValueError(f"background of more than {MAX_BACKGROUND} rows")
    base = np.array([r[0] for r in found], float)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 1_000 + 1):
                if not len(part):
                    continue
                x = np.stack(batch[features_col].iloc[part]).astype(float)
                values = sampled_shap(predict, x, base, orders, seed)
                yield pd.DataFrame({
                    id_col: np.repeat(batch[id_col].to_numpy()[part], x.shape[1]),
                    "feature": np.tile(np.arange(1, x.shape[1] + 1), len(part)), "shap_value": values.ravel(),
                })

    ship_package(rows.sparkSession)
    schema = f"{id_col} {rows.schema[id_col].dataType.simpleString()}, feature int, shap_value double"
    return (rows if found else rows.limit(0)).select(id_col, features_col).mapInPandas(explain, schema)
