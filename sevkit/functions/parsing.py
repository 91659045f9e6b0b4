"""Column helpers for raw CSV lines: quote-aware splitting, trimming, number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a comma inside double quotes while a line is split.
QUOTED_COMMA = "\u0001"
# Unicode white space at either end (so a no-break space pads like a space).
EDGE_SPACE = r"(?U)^\s+|\s+$"
BLANK = r"(?U)^\s*$"
ASCII_DIGITS = r"^[0-9]+$"
# Optional sign, ASCII digits, at most one point, no exponent.
SIGNED_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def drop_one_trailing_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, if there is one."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def strip_cr(col_name: str) -> Column:
    c = F.col(col_name)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK)


def split_fields(text: Column, unquote: bool = False) -> Column:
    """Split on commas outside double quotes, reading left to right: each quote
    character toggles between outside and inside. Commas inside quotes are masked,
    the line is split, and the masks are restored. Lines without a quote take a
    plain split, which keeps the common path cheap. Trailing empty fields are kept."""
    pieces = F.split(text, '"', -1)
    masked = F.transform(
        pieces, lambda p, i: F.when(i % 2 == 1, F.regexp_replace(p, ",", QUOTED_COMMA)).otherwise(p)
    )
    quoted = F.transform(
        F.split(F.array_join(masked, '"'), ",", -1), lambda f: F.regexp_replace(f, QUOTED_COMMA, ",")
    )
    fields = F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))
    if unquote:
        fields = F.transform(fields, lambda f: F.regexp_replace(f, '"', ""))
    return fields


def trim_space(text: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def is_ascii_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(ASCII_DIGITS), F.lit(False))


def is_signed_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(SIGNED_DECIMAL), F.lit(False))
