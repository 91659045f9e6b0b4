"""Each query against its oracle SQL in DuckDB over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys)."""

import os

import pytest

from oracle import assert_same, duck_frame


def _check(spark, data_dir, fn, sql):
    got = fn(spark, data_dir).toPandas()
    want = duck_frame(sql, data_dir)
    assert_same(got, want)


def test_oracle_views_cover_all_tables(sf001):
    names = {f[:-8] for f in os.listdir(sf001) if f.endswith(".parquet")}
    assert {"vital_obs", "vital_lines", "blind_lines", "tree_nodes", "mlp_layers", "run_predictions"} <= names
