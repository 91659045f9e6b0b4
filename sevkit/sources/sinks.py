"""File sinks: prediction files, reports, quarantines and the versioned run table.

Everything is written with Spark's writers, so output is produced in parallel
by the executors and lands in whatever shared file system the path names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevkit.operators.runlog import current_runs


def write_table(df: DataFrame, path: str) -> None:
    """Write a typed table as Parquet (replacing an earlier run's output at ``path``)."""
    df.write.mode("overwrite").parquet(path)


def write_predictions(df: DataFrame, path: str) -> None:
    """CSV with header i,pred_gi,pred_yi; doubles at full precision."""
    df.select("i", "pred_gi", "pred_yi").write.mode("overwrite").option("header", True).csv(path)


def append_run_predictions(predictions: DataFrame, table: str, run_id: int) -> None:
    """Add the predictions of a run to the stored ones at ``table``, in a partition of their own.
    Writing a run again replaces its partition and no other."""
    predictions.write.mode("overwrite").parquet(f"{table}/run_id={run_id}")


def formatted_predictions(df: DataFrame) -> DataFrame:
    """i, gravid as fixed-point text with four decimals (no thousands separators), classe."""
    return df.select(
        F.col("i"),
        F.when(F.col("gravid").isNotNull(), F.format_string("%.4f", F.col("gravid"))).alias("gravid"),
        F.col("classe"),
    )


def write_formatted_predictions(df: DataFrame, path: str) -> None:
    """CSV with header i,gravid,classe and gravid to four decimals."""
    formatted_predictions(df).write.mode("overwrite").option("header", True).csv(path)


def write_report(summary: DataFrame, report: DataFrame, path: str) -> None:
    """Accuracy as a percentage with two decimals, and the per-class report beside it."""
    summary.withColumn(
        "accuracy_pct", F.when(F.col("accuracy").isNotNull(), F.format_string("%.2f%%", F.col("accuracy") * 100))
    ).write.mode("overwrite").option("header", True).csv(f"{path}/accuracy")
    report.write.mode("overwrite").option("header", True).csv(f"{path}/classification_report")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, table: str, key: str = "version") -> list[int]:
    """Numbers of the folders ``key=<n>`` in a table folder whose write finished (they hold _SUCCESS)."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(f"{key}=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_run_table(spark: SparkSession, table: str) -> DataFrame | None:
    versions = committed_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table}/version={versions[-1]:09d}")


def merge_run_log(entries: DataFrame, table: str) -> int | None:
    """Merge log entries into the run table at ``table``: one row per run_id, an
    entry replacing the stored row only when its logged_at is later. Each merge
    that changes something writes a new committed version; a merge that changes
    nothing writes none, so rerunning it on the same input is a no-op.
    Returns the version written, or None."""
    spark = entries.sparkSession
    incoming = current_runs(entries)
    stored = read_run_table(spark, table)
    if stored is None:
        merged = incoming
        changed = True
    else:
        newer = incoming.alias("n").join(
            stored.select("run_id", F.col("logged_at").alias("_old")), "run_id", "left"
        ).filter(F.col("_old").isNull() | (F.col("logged_at") > F.col("_old")))
        changed = not newer.isEmpty()
        merged = current_runs(stored.unionByName(incoming))
    if not changed:
        return None
    versions = committed_versions(spark, table)
    version = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{table}/version={version:09d}")
    return version
