"""From raw documents to sharded training text.

Each stage takes the documents that the one before it kept, decides over all of them, and
returns those that stay, with the columns of ``documents``; the last adds the shard.
``run`` stores every stage's result in the shared checkpoint folder, so that a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevkit.llm import decontaminate, language, mixing, ngram_join, sharding
from sevkit.llm.queries import SHARDS
from sevkit.session import scratch_path
from sevkit.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, list[str], str]:
    """``docs`` with column names that no result column can clash with, these names, and the text's."""
    names = [f"_c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names, names[docs.columns.index("text")]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told. Texts without letters and ambiguous ones go.

    The model learns from the documents' own labels; without any label, none can be told and all texts with letters stay.
    """
    model = language.fit(docs)
    plain, names, text = _numbered(docs)
    if not model.languages:
        return plain.where(F.col(text).rlike(r"\p{L}")).toDF(*docs.columns)
    told = language.identify(plain, model, names, text).where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("ambiguous"))
    return told.select(*names).toDF(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    """
    plain, names, text = _numbered(docs)
    path = scratch_path(spark, "numbered")
    plain.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    doc_id = F.col(names[docs.columns.index("doc_id")])
    groups = ngram_join.join_similar(rows, "_row", text).select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    placed = rows.select("_row", F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "_row").alias("place")).join(groups, "_row")
    first = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    others = placed.join(first, "group").where("_row <> first._row").select("_row")
    return rows.join(others, "_row", "left_anti").select(*names).toDF(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    plain, names, text = _numbered(docs)
    found = decontaminate.find_benchmark(plain, read_table(spark, sf_dir, "benchmark"), names, text_col=text)
    return found.where("n_hit = 0").select(*names).toDF(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight; a document taken twice stands in two rows."""
    return mixing.mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard on which each belongs."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_similar),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
