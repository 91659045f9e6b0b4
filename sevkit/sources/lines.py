"""Raw CSV line ingestion: labeled and blind observation files.

Files arrive as one row per physical line (``line_id, file_name, line_no,
arrived_at, line``). Parsing is column expressions only, so it runs inside
whole-stage code generation; the one shuffle is the per-id reduction that keeps
one version of each observation, done as an aggregate with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevkit.functions.parsing import (
    is_ascii_digits,
    is_blank,
    is_signed_decimal,
    split_fields,
    strip_cr,
    trim_space,
)
from sevkit.operators.prepare import clean_numeric

LABELED_FIELDS = ("id", "systolic", "diastolic", "qpa", "pulse", "resp", "severity", "label")
VALUE_FIELDS = LABELED_FIELDS[1:]
CLASSES = ("1", "2", "3", "4")
FULL_BLIND = ("id", "systolic", "diastolic", "qpa", "pulse", "resp", "severity")
REDUCED_BLIND = ("id", "qpa", "pulse", "resp", "severity")

KIND_BLANK, KIND_HEADER, KIND_VALID, KIND_REJECTED = "blank", "header", "valid", "rejected"


def _field(i: int) -> Column:
    return trim_space(F.try_element_at(F.col("_fields"), F.lit(i + 1)))


def classify_labeled_lines(lines: DataFrame) -> DataFrame:
    """Tag every raw labeled line with ``kind`` (blank, header, valid, rejected)
    and, for rejects, the first broken rule in ``reason``: field_count, bad_id,
    bad_number, bad_class. Valid lines get typed value columns."""
    staged = lines.withColumn("_text", strip_cr("line")).withColumn("_fields", split_fields(F.col("_text")))
    n_fields = F.size("_fields")
    first = trim_space(F.try_element_at(F.col("_fields"), F.lit(1)))
    numbers_ok = F.lit(True)
    for i in range(1, 7):
        numbers_ok = numbers_ok & is_signed_decimal(_field(i))
    id_text = _field(0)
    id_ok = is_ascii_digits(id_text) & id_text.try_cast("bigint").isNotNull()
    class_ok = F.coalesce(_field(7).isin(*CLASSES), F.lit(False))
    reason = (
        F.when(n_fields != 8, F.lit("field_count"))
        .when(~id_ok, F.lit("bad_id"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~class_ok, F.lit("bad_class"))
    )
    kind = (
        F.when(is_blank(F.col("_text")), F.lit(KIND_BLANK))
        .when(first == "i", F.lit(KIND_HEADER))
        .when(reason.isNull(), F.lit(KIND_VALID))
        .otherwise(F.lit(KIND_REJECTED))
    )
    tagged = staged.withColumn("kind", kind).withColumn(
        "reason", F.when(F.col("kind") == KIND_REJECTED, reason)
    )
    valid = F.col("kind") == KIND_VALID
    typed = [F.when(valid, _field(0).try_cast("bigint")).alias("id")]
    typed += [F.when(valid, _field(i).try_cast("double")).alias(name) for i, name in enumerate(VALUE_FIELDS[:-1], 1)]
    typed.append(F.when(valid, _field(7).try_cast("int")).alias("label"))
    return tagged.select("line_id", "file_name", "line_no", "arrived_at", "kind", "reason", *typed)


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per id: the valid line with the latest arrived_at, then the largest line_id."""
    carried = [*VALUE_FIELDS, "file_name", "line_no"]
    best = valid.groupBy("id").agg(
        F.max(F.struct("arrived_at", "line_id", *carried)).alias("_v")
    )
    return best.select(
        "id", *[F.col(f"_v.{c}").alias(c) for c in carried], F.col("_v.arrived_at").alias("arrived_at")
    )


def ingest_labeled(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean observations, rejects) from raw labeled lines."""
    return labeled_outputs(classify_labeled_lines(lines))


def labeled_outputs(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean observations, rejects) from lines tagged by ``classify_labeled_lines``."""
    clean = latest_versions(tagged.filter(F.col("kind") == KIND_VALID))
    rejects = tagged.filter(F.col("kind") == KIND_REJECTED).select("line_id", "file_name", "line_no", "reason")
    return clean, rejects


def file_load_audit(lines: DataFrame) -> DataFrame:
    """Per source file: line kinds, distinct valid ids, arrival span, the date in
    the file name (``vitals_YYYYMMDD``) and whether the file came two or more days late."""
    tagged = classify_labeled_lines(lines)
    kind = F.col("kind")
    per_file = tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == KIND_HEADER, F.lit(1))).alias("header_lines"),
        F.count(F.when(kind == KIND_BLANK, F.lit(1))).alias("blank_lines"),
        F.count(F.when(kind == KIND_VALID, F.lit(1))).alias("valid_lines"),
        F.count(F.when(kind == KIND_REJECTED, F.lit(1))).alias("rejected_lines"),
        F.countDistinct(F.when(kind == KIND_VALID, F.col("id"))).alias("distinct_valid_ids"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    digits = F.regexp_extract("file_name", r"vitals_([0-9]{8})", 1)
    file_date = F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))
    with_date = per_file.withColumn("file_date", file_date)
    late = F.coalesce(
        F.unix_micros("first_arrival") >= (F.unix_date("file_date") + 2) * F.lit(86_400_000_000), F.lit(False)
    )
    return with_date.withColumn("late", late)


def duplicate_observations(lines: DataFrame) -> DataFrame:
    """Ids carried by two or more valid lines, with the number of distinct value
    tuples (after parsing) and whether they conflict."""
    valid = classify_labeled_lines(lines).filter(F.col("kind") == KIND_VALID)
    per_id = valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct(F.struct(*VALUE_FIELDS)).alias("distinct_values"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.countDistinct("file_name").alias("files"),
    )
    return per_id.filter(F.col("versions") >= 2).select(
        "id", "versions", "distinct_values", (F.col("distinct_values") > 1).alias("conflicting"),
        "first_arrival", "last_arrival", "files",
    )


def classify_blind_lines(lines: DataFrame) -> DataFrame:
    """Tag raw blind lines. The layout is chosen per line by field count: 7 fields
    is 'full', 5 is 'reduced'. Features must be plain decimals; the severity text is
    cleaned of junk and becomes null when nothing readable is left."""
    staged = lines.withColumn("_text", strip_cr("line")).withColumn(
        "_fields", split_fields(F.col("_text"), unquote=True)
    )
    n = F.size("_fields")
    layout = F.when(n == 7, F.lit("full")).when(n == 5, F.lit("reduced"))
    full = F.col("_layout") == "full"

    def at(full_pos: int, reduced_pos: int | None) -> Column:
        if reduced_pos is None:
            return F.when(full, _field(full_pos))
        return F.when(full, _field(full_pos)).otherwise(_field(reduced_pos))

    staged = staged.withColumn("_layout", layout)
    id_text = _field(0)
    systolic, diastolic = at(1, None), at(2, None)
    qpa, pulse, resp = at(3, 1), at(4, 2), at(5, 3)
    sev_raw = F.when(full, F.try_element_at(F.col("_fields"), F.lit(7))).otherwise(F.try_element_at(F.col("_fields"), F.lit(5)))
    feats_ok = is_signed_decimal(qpa) & is_signed_decimal(pulse) & is_signed_decimal(resp)
    feats_ok = feats_ok & F.when(full, is_signed_decimal(systolic) & is_signed_decimal(diastolic)).otherwise(F.lit(True))
    id_ok = is_ascii_digits(id_text) & id_text.try_cast("bigint").isNotNull()
    first = trim_space(F.try_element_at(F.col("_fields"), F.lit(1)))
    reason = (
        F.when(F.col("_layout").isNull(), F.lit("field_count"))
        .when(~id_ok, F.lit("bad_id"))
        .when(~feats_ok, F.lit("bad_number"))
    )
    kind = (
        F.when(is_blank(F.col("_text")), F.lit(KIND_BLANK))
        .when(first == "i", F.lit(KIND_HEADER))
        .when(reason.isNull(), F.lit(KIND_VALID))
        .otherwise(F.lit(KIND_REJECTED))
    )
    tagged = staged.withColumn("kind", kind).withColumn("reason", F.when(F.col("kind") == KIND_REJECTED, reason))
    valid = F.col("kind") == KIND_VALID
    return tagged.select(
        "line_id", "file_name", "line_no", "arrived_at", "kind", "reason",
        F.when(valid, id_text.try_cast("bigint")).alias("id"),
        F.when(valid, systolic.try_cast("double")).alias("systolic"),
        F.when(valid, diastolic.try_cast("double")).alias("diastolic"),
        F.when(valid, qpa.try_cast("double")).alias("qpa"),
        F.when(valid, pulse.try_cast("double")).alias("pulse"),
        F.when(valid, resp.try_cast("double")).alias("resp"),
        F.when(valid, clean_numeric(sev_raw)).alias("severity"),
        F.when(valid, F.col("_layout")).alias("layout"),
    )


BLIND_COLUMNS = ("id", "systolic", "diastolic", "qpa", "pulse", "resp", "severity", "layout", "file_name", "line_no")


def first_blind_versions(valid: DataFrame) -> DataFrame:
    """One row per id: the valid line with the smallest line_id."""
    carried = [c for c in BLIND_COLUMNS if c != "id"]
    best = valid.groupBy("id").agg(F.min(F.struct("line_id", *carried)).alias("_v"))
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in carried])


def ingest_blind(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed blind rows, rejects) from raw blind lines."""
    return blind_outputs(classify_blind_lines(lines))


def blind_outputs(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed blind rows, rejects) from lines tagged by ``classify_blind_lines``."""
    typed = first_blind_versions(tagged.filter(F.col("kind") == KIND_VALID))
    rejects = tagged.filter(F.col("kind") == KIND_REJECTED).select("line_id", "file_name", "line_no", "reason")
    return typed, rejects
