"""Explaining models on wide tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevkit.operators import sampling
from sevkit.operators.explain import explain_rows
from sevkit.sources.tables import read_table

WIDTH, BACKGROUND_ROWS = 64, 100

#: Rows that a task explains, about; each costs some thousand evaluations of the model.
TASK_ROWS = 2_000


def paired_relu(x: np.ndarray) -> np.ndarray:
    """A fixed model on an even number of features: the positive parts of each first plus twice its second neighbour."""
    return np.maximum(0.0, x[:, 0::2] + 2 * x[:, 1::2]).sum(axis=1)


def shap_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the 64 features of every embedding adds to the output of ``paired_relu``, against 100 sampled embeddings."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = read_table(spark, data_dir, "embeddings").where((F.size("embedding") == WIDTH) & finite)
    background = sampling.hash_sample(whole, BACKGROUND_ROWS, 42, "sample", id_col="vec_id")
    tasks = max(whole.count() // TASK_ROWS, spark.sparkContext.defaultParallelism)
    return explain_rows(whole.repartition(tasks, "vec_id"), background, paired_relu, id_col="vec_id", features_col="embedding")
