"""The corpus jobs over a folder of tables: one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevkit.llm import decontaminate, exact_copies, filter_audit, fuzzy_lines, language, lexical_search, license_texts, licenses, line_quality, mixing, ngram_join, repeats, secrets, sharding
from sevkit.sources.tables import read_table

#: Shards that training readers open in parallel.
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    sized = mixing.sized_rows(documents(spark, data_dir))
    plan = mixing.plan_mix(sized, mixing.cyclic_weights(sized))
    return mixing.take(sized, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard on which each document belongs."""
    placed = sharding.assign_shards(documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "shard", "source", "n_chars")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and the one that stays."""
    return exact_copies.group_copies(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, of how many items and words."""
    found = decontaminate.find_benchmark(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that learns from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model, ["doc_id", held_out])


def license_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where the naming phrases stand."""
    naming = {phrase: f"name:{label}" for phrase, label in licenses.PHRASES.items()}
    found = licenses.find_licenses(documents(spark, data_dir), {**licenses.TEMPLATES, **license_texts.TEXTS, **naming})
    named = F.filter("matches", lambda m: m["label"].startswith("name:"))
    label = lambda m: F.regexp_replace(m["label"], "^name:", "")
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, label))), ",")
    first = F.transform(named, lambda m: m["first"])
    covered = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"] - 1)))))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.when(F.size("matches") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: how many of each kind, and where they all stand."""
    rules = secrets.BASE_RULES + secrets.FORMAT_RULES
    found = secrets.find_secrets(documents(spark, data_dir), rules)
    n_base = len(secrets.BASE_RULES)
    count = lambda k: F.size(F.filter("spans", lambda s: s["rule"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["rule"] < n_base)
    return found.select(
        "doc_id", *[count(k).alias(f"n_{rule.kind}") for k, rule in enumerate(secrets.BASE_RULES)],
        F.sha2(secrets.describe_spans(base, rules), 256).alias("base_sha256"), secrets.describe_spans(F.col("spans"), rules).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return ngram_join.join_similar(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that stand in several places."""
    found = repeats.remove_repeats(documents(spark, data_dir), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, exactly or nearly."""
    return fuzzy_lines.repeated_lines(documents(spark, data_dir))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of each text, and whether it is long and varied enough and stays mostly whole when bad lines go."""
    judged = line_quality.text_figures(line_quality.clean_lines(documents(spark, data_dir).select("doc_id", "text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "lost", F.size("removed").cast("long").alias("n_removed_lines"),
    )


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, by language: too short (A), too few distinct
    words (B), many capitals (C), symbols of markup (D), and copies of earlier texts (E)."""
    text = F.coalesce("text", F.lit(""))
    words = line_quality.words_of(F.col("text"))
    filters = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return filter_audit.audit_filters(documents(spark, data_dir), read_table(spark, data_dir, "labels"), filters, repeats="E")
