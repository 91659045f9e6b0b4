"""Cleaning texts line by line, and then judging documents by what that leaves.

Menus, titles and notices stand on lines of their own, so they are found and removed there; a page with some
of them keeps its prose. A document that is mostly such lines loses most of its
text, and goes as a whole. Everything is computed inside the row by SQL functions: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: A sentence end: a full stop, exclamation or question mark of any script, closing quotes or brackets, then a gap.
SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*([\x20\x09-\x0D]|$)"""

#: Notices that web pages repeat.
NOTICES = (
    "all rights reserved", "accept cookies", "use of cookies", "uses cookies", "enable javascript", "javascript is disabled",
    "privacy policy", "terms of use", "terms of service", "lorem ipsum", "skip to content", "subscribe to our newsletter",
)

#: Rules that a line fails, by name, first match first. Each takes a line and returns a condition.
#: The patterns take time in proportion to the line, so that a whole book on one line does no harm.
LINE_RULES: dict[str, Callable[[Column], Column]] = {
    # Three or more entries between separators.
    "navigation": lambda line: line.rlike(r"\x20[|>»·•]\x20.*\x20[|>»·•](\x20|$)"),
    # One symbol or more for ten words.
    "symbols": lambda line: line.rlike(f"[{SYMBOLS}]") & (10 * F.regexp_count(line, F.lit(f"[{SYMBOLS}]")) >= F.regexp_count(line, F.lit(WORD))),
    # Capitals, and no letter but capitals.
    "capitals": lambda line: line.rlike(r"^[^\p{Ll}\p{Lo}]*+$") & line.rlike(r"\p{Lu}{2}"),
    "notice": lambda line: line.rlike("(?i)" + "|".join(NOTICES)),
    # Titles, buttons and list entries hold no sentence end.
    "punctuation": lambda line: ~line.rlike(SENTENCE_END),
}


def words_of(text: Column) -> Column:
    """The words between white space; null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def clean_lines(
    docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES, most_lost: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``clean_text``, the lines that fail no rule; ``removed``, the others as (line, rule), lines
    counted from 0; ``lost``, the share of characters on them; and ``kept``, false if that is above ``most_lost``.

    Lines without words stay. A text without words, also null, loses nothing but isn't kept. Rows are judged one by
    one, so repeated rows fare alike. Columns that bear one of these names give way to the new ones.
    """
    names = ("clean_text", "removed", "lost", "kept")
    own = [c for c in docs.columns if c not in names]
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = lambda line: reduce(lambda found, rule: found.when(rule[1](line), rule[0]), rules.items(), F.when(~line.rlike(WORD), None))
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line"), line.alias("text"), failed(line).alias("rule")))
    passed = F.filter("_lines", lambda line: line["rule"].isNull())
    parted = docs.select(*own, F.length(text).alias("_size"), text.rlike(WORD).alias("_any"), lines.alias("_lines")).select(
        *own, "_size", "_any", F.filter("_lines", lambda line: line["rule"].isNotNull()).alias("_failed"),
        F.array_join(F.transform(passed, lambda line: line["text"]), "\n").alias("clean_text"),
    )
    size = F.aggregate("_failed", F.lit(0).cast("long"), lambda n, line: n + F.length(line["text"]))
    lost = F.when(F.size("_failed") > 0, size / F.col("_size")).otherwise(0.0)
    return parted.select(
        *own, "clean_text", F.transform("_failed", lambda line: F.struct(line["line"], line["rule"])).alias("removed"),
        lost.alias("lost"), (F.col("_any") & (lost <= most_lost)).alias("kept"),
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once. A column named in a lambda would be computed
    anew for each element where Spark moves a later filter below the projection."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column, window: int) -> Column:
    """How many of ``words`` stand inside a run of ``window`` words that occurs more than once."""
    # Sorting brings equal runs together; each is compared with its neighbours.
    run = lambda own, i: F.struct(F.xxhash64(*[F.get(own, i + k) for k in range(window)]).alias("run"), i.alias("at"))
    ordered = lambda own: F.sort_array(F.slice(F.transform(own, lambda _, i: run(own, i)), 1, F.greatest(F.size(own) - (window - 1), F.lit(0))))
    equal = lambda x, other: F.coalesce(other["run"] == x["run"], F.lit(False))
    twice = lambda runs: F.filter(runs, lambda x, i: equal(x, F.get(runs, i - 1)) | equal(x, F.get(runs, i + 1)))
    covered = lambda runs: F.flatten(F.transform(twice(runs), lambda x: F.array(*[x["at"] + k for k in range(window)])))
    return _let(words, lambda own: _let(ordered(own), lambda runs: F.size(F.array_distinct(covered(runs)))))


def text_figures(docs: DataFrame, text_col: str = "text", window: int = 3) -> DataFrame:
    """``docs`` with figures of each whole text, zero for null.

    n_words; word_chars, the characters in them; n_symbols; n_dup_lines, the lines with a word that equal an earlier line;
    n_repeat_words, the words inside any run of ``window`` words that stands in the text more than once.
    Columns that bear one of these names give way to the new ones.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    own = [c for c in docs.columns if c not in names]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(*own, words_of(text).alias("_words"), lines.alias("_word_lines"), F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"))
    return split.select(
        *own, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), F.col("n_symbols").cast("long"),
        (F.size("_word_lines") - F.size(F.array_distinct("_word_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), window).cast("long").alias("n_repeat_words"),
    )
