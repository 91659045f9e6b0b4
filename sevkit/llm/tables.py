"""Small helpers on DataFrames that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevkit.session import scratch_path

#: Rows up to which a table of a few narrow columns is broadcast (some MB).
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else as it is: then the
    join shuffles, and adaptive execution splits its hot keys."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder as a table bucketed by ``key``: later joins
    on the key leave its rows where they are and move only the other side."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "buckets")
    name = f"sevkit_{path.rsplit('-', 1)[1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(name)
    return spark.table(name)
