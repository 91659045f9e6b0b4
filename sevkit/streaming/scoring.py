"""Restartable streaming scoring of blind lines with stored trees.

Blind lines are parsed as the batch ingestion does and scored by the stored severity and
class trees (a compiled, code-generated projection). Spark's keyed state remembers for each id
the batches that first and last held it. An id is new if these are the same batch; then the
prediction for its valid line with the smallest ``line_id`` is written to
``out_dir/batch_id=<n>``. State and progress are in the checkpoint folder, and a replayed batch
has the same time and writes the same folder again, so a stop at any point neither loses nor
doubles a row. The state holds one small row per id; for very many ids, choose the
RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sevkit.session import checkpoint_root
from sevkit.sources import lines as L
from sevkit.sources.sinks import committed_versions
from sevkit.streaming.ingest import line_stream

SCORED_SCHEMA = "i bigint, pred_gi double, pred_yi int"


def scored_ids(lines: DataFrame, severity: Column, klass: Column) -> DataFrame:
    """Per id of a stream of blind lines: the prediction for its first line, and the times of the
    first and the last batch that held the id."""
    valid = L.classify_blind_lines(lines).filter(F.col("kind") == L.KIND_VALID)
    scored = valid.select("id", "line_id", severity.alias("pred_gi"), klass.cast("int").alias("pred_yi"), F.current_timestamp().alias("batch"))
    return scored.groupBy("id").agg(
        F.min(F.struct("line_id", "pred_gi", "pred_yi")).alias("best"), F.min("batch").alias("first"), F.max("batch").alias("last"))


def write_new(ids: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the predictions of the ids that no earlier batch held."""
    new = ids.where("first = last").select(F.col("id").alias("i"), "best.pred_gi", "best.pred_yi")
    new.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def start_blind_scoring(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    severity: Column,
    klass: Column,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring the Parquet blind-line files below ``source``.

    ``severity`` and ``klass`` are the compiled tree expressions
    (``sevkit.operators.nodes.tree_prediction``)."""
    checkpoint_root(spark)
    ids = scored_ids(line_stream(spark, source, files_per_batch), severity, klass)
    writer = ids.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_new(df, bid, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """All predictions of complete batches so far: i, pred_gi, pred_yi."""
    paths = [f"{out_dir}/batch_id={n}" for n in committed_versions(spark, out_dir, "batch_id")]
    return spark.read.schema(SCORED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCORED_SCHEMA)
