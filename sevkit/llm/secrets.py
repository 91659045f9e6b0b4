"""Finding secrets with regular expressions behind a trigram index.

From each rule's expression follows which letter triples a matching text must hold, as a
Boolean query: all of a word's triples, for any of the alternative words. The index
notes for every text which of the rules' triples it holds, next to the text itself, so
that postings are intersected without a shuffle. Only the texts that pass are searched
with the expression. A rule without mandatory triples, such as a run of hex digits, searches
every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments to a telling name, cloud access keys, and long runs of hex digits.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Further well-known token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
)

#: Alternative words beyond which a part of an expression no longer counts as mandatory wording.
_WAYS = 64


def _words(node: tuple) -> set[str] | None:
    """All strings that a part of an expression can match, or None if there are too many."""
    kind, value = node
    if kind is ops.LITERAL:
        return {chr(value)}
    if kind is ops.IN and all(k is ops.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is ops.SUBPATTERN:
        return _joined(value[3])
    if kind is ops.BRANCH:
        ways = [_joined(branch) for branch in value[1]]
        return None if None in ways else set().union(*ways)
    if kind is ops.MAX_REPEAT and value[1] == 1 and (once := _joined(value[2])) is not None:
        return once | {""} if value[0] == 0 else once
    return None


def _joined(nodes: Sequence[tuple]) -> set[str] | None:
    whole = {""}
    for node in nodes:
        ways = _words(node)
        if ways is None or len(whole) * len(ways) > _WAYS:
            return None
        whole = {a + b for a, b in product(whole, ways)}
    return whole


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Lower-case triples that every match needs: all clauses, in each any word, of it all triples.

    An empty list means that the expression has no mandatory triple.
    """
    clauses, run = [], {""}
    for node in [*_parser.parse(pattern), None]:
        ways = _words(node) if node else None
        optional = ways is not None and "" in ways and min(map(len, run)) >= 3  # adds nothing mandatory
        if ways is not None and not optional and len(run) * len(ways) <= _WAYS:
            run = {a + b for a, b in product(run, ways)}
            continue
        if min(map(len, run)) >= 3:
            clauses.append(sorted({w.lower() for w in run}))
        run = ways or {""}
    return [[sorted({w[i : i + 3] for i in range(len(w) - 2)}) for w in words] for words in clauses]


def _passes(query: list[list[list[str]]], postings: Column) -> Column:
    """Whether a text's postings satisfy ``query``."""
    has = lambda triples: reduce(and_, [F.array_contains(postings, t) for t in triples])
    return reduce(and_, [reduce(or_, map(has, words)) for words in query], F.lit(True))


def _candidates(rule: Rule, index: int) -> Column:
    """For each match of a rule: the characters since the last one, its length, and whether it is long enough."""
    text, pattern = F.col("_text"), F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    return F.when(
        F.size(whole) > 0,
        F.transform(F.arrays_zip(whole.alias("w"), tested.alias("t")), lambda m, i: F.struct(
            F.lit(index).alias("rule"), i.alias("i"), F.get(gaps, i).alias("gap"),
            F.length(m["w"]).alias("length"), (F.length(m["t"]) >= rule.least).alias("valid"),
        )),
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with spans (start, rule, end): by start, then by the rule's place in ``rules``.

    Positions count characters from 0, the end excluded. Matches of one rule never overlap, those of
    different rules may. Null and empty texts have no spans. A column of ``docs`` named spans gives way.
    """
    keep = [c for c in keep if c != "spans"]
    queries = [trigram_query(rule.pattern) for rule in rules]
    triples = sorted({t for query in queries for words in query for word in words for t in word})
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*keep).alias("_keep"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    low = F.col("_low")  # a column of its own, so that each text is lower-cased once
    indexed = texts.withColumn("_low", F.lower("_text")).withColumn("_postings", F.array_compact(F.array(*[F.when(low.contains(t), F.lit(t)) for t in triples])) if triples else F.array().cast("array<string>"))
    found = [F.when(_passes(query, F.col("_postings")), _candidates(rule, i)) for i, (rule, query) in enumerate(zip(rules, queries))]
    matches = indexed.select("_row", "_keep", F.explode_outer(F.flatten(F.array_compact(F.array(*found)))).alias("m"))
    # Few matches leave a text; all of one text meet once, for their positions and for the list.
    text_rows = matches.repartition("_row").select("_row", "_keep", "m.*")
    order = Window.partitionBy("_row", "rule").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(order)
    span = F.struct((end - F.col("length")).alias("start"), "rule", end.alias("end"))
    return (
        text_rows.withColumn("span", span)
        .groupBy("_row")
        .agg(F.first("_keep").alias("_keep"), F.array_sort(F.collect_list(F.when(F.col("valid"), F.col("span")))).alias("spans"))
        .select("_keep.*", "spans")
    )


def describe_spans(spans: Column, rules: Sequence[Rule]) -> Column:
    """``spans`` as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")
