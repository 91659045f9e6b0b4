"""Column checks, projections and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit import FEATURES, ID, LABEL, TARGET

MIN_DEVIATION = 1e-7


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job needs; names every missing one."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))


def select_model_columns(
    df: DataFrame,
    id_col: str = ID,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    label: str = LABEL,
) -> DataFrame:
    """Check that id, features, target and class exist, then project them with the
    class cast to int. Nulls are kept."""
    required = [id_col, *features, target, label]
    require_columns(df, required)
    return df.select(
        F.col(id_col).cast("bigint").alias(id_col),
        *[F.col(f).cast("double").alias(f) for f in features],
        F.col(target).cast("double").alias(target),
        F.col(label).cast("int").alias(label),
    )


def feature_moments(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean and population variance of each feature over ``train``: one row per
    feature (feature, position, mean, variance). A single aggregation pass."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.var_pop(f).alias(f"v_{f}")]
    row = train.agg(*aggs)
    parts = [
        row.select(
            F.lit(f).alias("feature"),
            F.lit(i).alias("position"),
            F.col(f"m_{f}").alias("mean"),
            F.col(f"v_{f}").alias("variance"),
        )
        for i, f in enumerate(features)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collect_moments(moments: DataFrame) -> dict[str, tuple[float, float]]:
    """Bring the per-feature moments (two numbers per feature) to the driver."""
    return {r["feature"]: (r["mean"], r["variance"]) for r in moments.collect()}


def standardize(
    df: DataFrame,
    moments: dict[str, tuple[float, float]],
    features: Sequence[str] = FEATURES,
    suffix: str = "_z",
) -> DataFrame:
    """Add f + suffix = (f - mean) / max(sqrt(variance), 1e-7) for each feature."""
    out = df
    for f in features:
        mean, var = moments[f]
        dev = max((var or 0.0) ** 0.5, MIN_DEVIATION)
        out = out.withColumn(f + suffix, (F.col(f) - F.lit(mean)) / F.lit(dev))
    return out


JUNK_NUMBER = r"[^0-9.\-]"
PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_numeric(col, out_type=T.DoubleType()):
    """Strip every character other than ASCII digits, '.' and '-'; what is left
    must be a plain decimal number, else null. So ' 42.5;' -> 42.5, '-3.0kg' -> -3.0,
    '"1,5"' -> 15.0 (the comma is dropped), '1.2.3' and 'n/a' -> null."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, JUNK_NUMBER, "")
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped.try_cast(out_type))
