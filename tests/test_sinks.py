"""Files that jobs write are read back as text."""

from pyspark.sql import functions as F

from sevkit.session import scratch_path
from sevkit.sources import sinks


def _read(spark, path):
    return sorted(tuple(r) for r in spark.read.option("header", True).csv(path).collect())


def test_formatted_predictions(spark):
    rows = spark.createDataFrame([(1, 1234567.89016, 2), (2, 0.00004, 1), (3, None, None)], "i long, gravid double, classe int")
    path = scratch_path(spark, "test")
    sinks.write_formatted_predictions(rows, path)
    assert spark.read.option("header", True).csv(path).columns == ["i", "gravid", "classe"]
    assert _read(spark, path) == [("1", "1234567.8902", "2"), ("2", "0.0000", "1"), ("3", None, None)]


def test_report(spark):
    path = scratch_path(spark, "test")
    summary = spark.createDataFrame([(4, 0.66666)], "rows long, accuracy double")
    sinks.write_report(summary, spark.createDataFrame([(1, 0.5), (2, 1.0)], "label int, precision double"), path)
    assert _read(spark, f"{path}/accuracy") == [("4", "0.66666", "66.67%")]
    assert _read(spark, f"{path}/classification_report") == [("1", "0.5"), ("2", "1.0")]


def test_run_predictions_of_one_run_replace_only_their_own(spark):
    path = scratch_path(spark, "test")
    rows = spark.range(3)
    for run, part in ((7, rows), (8, rows.where("id < 2")), (7, rows.where("id = 0"))):
        sinks.append_run_predictions(part, path, run)
    stored = spark.read.parquet(path).groupBy("run_id").agg(F.count("*")).collect()
    assert sorted(tuple(r) for r in stored) == [(7, 1), (8, 2)]
