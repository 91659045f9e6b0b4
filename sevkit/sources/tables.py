"""Typed table readers and the basic row filters every job shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit import FEATURES, TARGET

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("systolic", T.DoubleType()),
        T.StructField("diastolic", T.DoubleType()),
        T.StructField("qpa", T.DoubleType()),
        T.StructField("pulse", T.DoubleType()),
        T.StructField("resp", T.DoubleType()),
        T.StructField("severity", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw line table with its explicit schema (never inferred).

    Parsing a line is regex work, so when the files give fewer scan partitions
    than the cluster runs tasks (a few large row groups), the lines are spread
    round-robin first; a table spread over many files is read as it is."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(parallelism)
    return lines


def features_present(features: Sequence[str] = FEATURES):
    """Condition: every feature is non-null."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def usable_rows(obs: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Rows whose features and target are all non-null: what a regression fit can use."""
    return obs.filter(features_present(features) & F.col(target).isNotNull())


def labeled_rows(obs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all non-null: what a classification fit can use."""
    return obs.filter(features_present(features))


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 8-column labeled CSV files (id, systolic, diastolic, qpa, pulse,
    resp, severity, label) with the explicit schema; a malformed row fails the
    read, and a path without rows is an error."""
    df = spark.read.schema(OBSERVATION_SCHEMA).option("header", False).option("mode", "FAILFAST").csv(path)
    if df.isEmpty():
        raise ValueError(f"no rows in {path!r}")
    return df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as a line table (line_id, file_name, line_no, arrived_at,
    line) for the line parsers: line_no counts lines within a file in file order,
    arrived_at is the file's modification time.

    A large file is read as several blocks by several tasks, so line numbers are
    computed without gathering a file in one place: lines are counted per (file,
    block start), offsets are running sums over that small table (broadcast
    back), and within a block a line's position follows from its row id, which
    increases through a task's rows."""
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per file block: windows over this table stay small.
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = raw.join(F.broadcast(offsets), ["file_name", "_block"])
    line_no = (F.col("_before") + F.col("line_id") - F.col("_first") + 1).cast("bigint")
    return numbered.select("line_id", "file_name", line_no.alias("line_no"), "arrived_at", "line")


def read_blind_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless blind CSV files in either layout (7 fields, or 5 without the
    pressures), the layout chosen per line by its field count; severity text is
    cleaned of junk. One row per id (its first line)."""
    from sevkit.sources.lines import ingest_blind

    return ingest_blind(read_text_lines(spark, path))[0]
