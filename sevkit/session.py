"""Session helpers: shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables and streaming checkpoints below it, so
    that they survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sevkit-{name}-{uuid.uuid4().hex[:12]}"


def run_table(spark: SparkSession) -> str:
    """The run table that experiments append to: the folder that ``spark.sevkit.runTable``
    names, else one beside the checkpoints."""
    return spark.conf.get("spark.sevkit.runTable", None) or f"{checkpoint_root(spark)}/sevkit-runs"


def prediction_table(spark: SparkSession) -> str:
    """The table of stored run predictions: the folder that ``spark.sevkit.predictionTable``
    names, else one beside the checkpoints."""
    return spark.conf.get("spark.sevkit.predictionTable", None) or f"{checkpoint_root(spark)}/sevkit-run-predictions"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, for large tables whose columns repeat much: written as Parquet, they take a small part of the space."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[stored] = path
    return stored


def release_rows(stored: DataFrame) -> None:
    """Delete the folder that ``stored_rows`` wrote for ``stored``, which nothing may read after that."""
    path = _WRITTEN.pop(stored, None)
    if path:
        spark = stored.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sevkit`` importable in the Python workers (for pandas UDFs).

    Zips the package's sources in memory once per SparkContext, writes the
    archive to the shared checkpoint folder and adds it with ``addPyFile``, so
    executors receive the same code as the driver."""
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    archive = f"{scratch_path(spark, 'code')}/sevkit.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(archive)
    _SHIPPED.add(key)
