"""Streaming ingestion and scoring: batch sizes, restarts and replays.

The line files are made up for the test: ids, values and arrival times are
invented, with a resend, a correction, a header, a blank and a broken line."""

import datetime
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from sevkit.operators import nodes as N
from sevkit.sources.tables import LINE_SCHEMA
from sevkit.streaming import scoring

T0 = datetime.datetime(2026, 1, 5, 8, 0, 0)


def _lines():
    rows = [
        ("f/a.txt", "i,si1,si2,si3,si4,si5,gi,yi"),
        ("f/a.txt", "1,10.0,7.0,1.5,80,12.0,40.0,2"),
        ("f/a.txt", "2,11.0,7.5,-2.0,95,14.0,55.5,3\r"),
        ("f/b.txt", "   "),
        ("f/b.txt", "3,9.0,6.0,0.5,70,10.0,20.0,5"),
        ("f/b.txt", "1,10.0,7.0,1.5,80,12.0,40.0,2"),
        ("f/c.txt", "2,11.0,7.5,-2.0,95,14.0,61.25,3"),
        ("f/c.txt", " 4 ,12.0,8.0,3.5,60,9.0,30.0,2"),
        ("f/d.txt", "5,8.0,5.0,2.5,100,16.0,80.0,4"),
        ("f/d.txt", "6,8.0,5.0,2.5"),
    ]
    out = []
    for i, (name, line) in enumerate(rows):
        out.append((i + 1, name, i + 1, T0 + datetime.timedelta(hours=i), line))
    return out


def _write_files(spark, rows, folder):
    by_file = {}
    for r in rows:
        by_file.setdefault(r[1], []).append(r)
    for k, (name, part) in enumerate(sorted(by_file.items())):
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k}")


def _copy(src_root, names, dst):
    for n in names:
        for f in os.listdir(f"{src_root}/{n}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src_root}/{n}/{f}", f"{dst}/{n}-{f}")


def _blind_lines():
    rows = [
        ("blind/full_1.txt", "i,si1,si2,si3,si4,si5,gi"),
        ("blind/full_1.txt", "10,9.0,6.0,1.0,80,12.0,40.5;"),
        ("blind/reduced_1.txt", "11,-1.0,120,18.0,n/a"),
        ("blind/full_2.txt", "10,9.0,6.0,1.0,80,12.0,40.5;"),
        ("blind/reduced_2.txt", "12,3.0,60,5.0,22"),
    ]
    return [(i + 1, n, i + 1, T0 + datetime.timedelta(hours=i), line) for i, (n, line) in enumerate(rows)]


def test_blind_stream_emits_each_id_once(spark):
    rows = _blind_lines()
    work = tempfile.mkdtemp(prefix="blind-stream-")
    staged, source = f"{work}/staged", f"{work}/source"
    os.makedirs(source)
    _write_files(spark, rows, staged)
    tree = {0: {"node_id": 0, "feature": "pulse", "threshold": 100.0, "left_id": 1, "right_id": 2, "prediction": 50.0},
            1: {"node_id": 1, "feature": None, "threshold": None, "left_id": None, "right_id": None, "prediction": 30.0},
            2: {"node_id": 2, "feature": None, "threshold": None, "left_id": None, "right_id": None, "prediction": 70.0}}
    sev, cls = N.tree_prediction(tree), N.tree_prediction(tree)
    _copy(staged, ["part0", "part1"], source)
    args = (f"{work}/out", f"{work}/ckpt", sev, cls)
    scoring.start_blind_scoring(spark, source, *args, files_per_batch=1).awaitTermination()
    _copy(staged, ["part2", "part3"], source)
    scoring.start_blind_scoring(spark, source, *args, files_per_batch=1).awaitTermination()
    got = sorted((r["i"], r["pred_gi"]) for r in scoring.read_scored(spark, f"{work}/out").collect())
    assert got == [(10, 30.0), (11, 70.0), (12, 30.0)]


def test_blind_stream_survives_a_stopped_first_write(spark):
    work = tempfile.mkdtemp(prefix="blind-stop-")
    os.makedirs(f"{work}/source")
    os.makedirs(f"{work}/out/batch_id=0/_temporary")
    _write_files(spark, _blind_lines(), f"{work}/staged")
    _copy(f"{work}/staged", ["part0", "part1", "part2", "part3"], f"{work}/source")
    assert scoring.read_scored(spark, f"{work}/out").count() == 0
    scoring.start_blind_scoring(spark, f"{work}/source", f"{work}/out", f"{work}/ckpt", F.col("pulse"), F.lit(1), files_per_batch=3).awaitTermination()
    assert sorted(r["i"] for r in scoring.read_scored(spark, f"{work}/out").collect()) == [10, 11, 12]
