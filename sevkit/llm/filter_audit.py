"""What each filter of a cleaning job removes in every order in which the filters could run.

A document counts as a mask: one bit for each filter that it fails. In a given order, the first filter
that it fails removes it. Orders that begin alike stand together when all are sorted, so each
mask is removed at a given step by a given filter in whole runs of orders. Adding a mask's count where such a
run begins, taking it off where it ends, and summing along the sorted orders gives the removals for every
order and step, from one row for each mask instead of one pass over the documents for each order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevkit.session import cut_lineage

COUNTS = ("n", "good", "toxic")


def removal_runs(filters: int) -> list[tuple[int, int, int, int, int]]:
    """(mask, step, filter, first, end): in the sorted orders [first, end), ``filter`` removes the mask at ``step``.

    A run is the orders that begin with filters which the mask passes, and go on with one which it fails.
    Its first order has the rank that the beginning's Lehmer code gives.
    """
    runs = []
    for step in range(1, filters + 1):
        length = factorial(filters - step)
        for start in permutations(range(filters), step):
            rank = sum(
                sum(other < f for other in set(range(filters)) - set(start[:i])) * factorial(filters - 1 - i)
                for i, f in enumerate(start)
            )
            passed, fails = sum(1 << f for f in start[:-1]), 1 << start[-1]
            runs += [(mask, step, start[-1], rank, rank + length) for mask in range(1 << filters) if mask & fails and not mask & passed]
    return runs


def repeats_earlier(keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(``keys``, repeated, rows): how many rows of ``keyed`` (_id, _text and ``keys``) have a text that also stands under a smaller id.

    Rows without an id repeat nothing, and nothing repeats them.
    """
    # Counting by id first spreads the rows of a text that stands in very many documents.
    single = keyed.groupBy("_text", "_id", *keys).agg(F.count("*").alias("_rows"))
    first = F.min(F.when(F.col("_id").isNotNull(), F.struct("_id", "_rows")))
    grouped = single.groupBy("_text", *keys).agg(
        F.sum("_rows").alias("_rows"), F.sum(F.when(F.col("_id").isNull(), F.col("_rows")).otherwise(0)).alias("_no_id"), first.alias("_first")
    )
    smallest = F.min("_first._id").over(Window.partitionBy("_text"))  # a row for each text and set of keys
    stays = F.col("_no_id") + F.when(F.col("_first._id") == F.col("_smallest"), F.col("_first._rows")).otherwise(0)
    counted = grouped.withColumn("_smallest", smallest).withColumn("_stay", stays)
    parts = F.array(
        F.struct(F.lit(False).alias("repeated"), F.col("_stay").alias("rows")),
        F.struct(F.lit(True).alias("repeated"), (F.col("_rows") - F.col("_stay")).alias("rows")),
    )
    return counted.select(*keys, F.inline(parts)).groupBy(*keys, "repeated").agg(F.sum("rows").alias("rows")).where("rows > 0")


def audit_orders(masks: DataFrame, filters: Sequence[str]) -> DataFrame:
    """For each part, order of ``filters`` and step, what the filter at that step does.

    ``masks`` holds (part, mask, n, good, toxic): documents, and good and toxic ones among them, that fail exactly the filters in ``mask``
    (filter i is bit i). Returns part, filter_order, step, and counts: kept after the step; removed by it;
    redundant, failing its filter but removed earlier; unique_fails, failing no other filter; good_lost and toxic_lost, removed here;
    shapley, what its filter removes in all orders together. Every part has a row for each order and step.
    """
    spark, n = masks.sparkSession, len(filters)
    runs = F.broadcast(spark.createDataFrame(removal_runs(n), "mask int, step int, filter int, first int, end int"))
    signed = lambda at, sign: F.struct(F.col(at).alias("rank"), *[(sign * F.col(c)).alias(c) for c in COUNTS])
    changes = masks.join(runs, "mask").select("part", "step", F.inline(F.array(signed("first", 1), signed("end", -1))))
    orders = ["".join(p) for p in permutations(filters)]
    grid = masks.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in COUNTS]
    )
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = (
        changes.unionByName(grid).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
        .select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS])
        .where(F.col("rank") < len(orders))
    )
    fails = lambda i: F.col("mask").bitwiseAND(1 << i) > 0
    each = F.array(*[
        F.struct(F.sum(F.when(fails(i), F.col("n")).otherwise(0)).alias("fails"), F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)).alias("only"))
        for i in range(n)
    ])
    totals = masks.groupBy("part").agg(F.sum("n").alias("all"), each.alias("each"))
    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    letter = F.substring(order, F.col("step"), F.lit(1))
    own = F.get("each", F.array_position(F.array(*map(F.lit, filters)), letter).cast("int") - 1)
    upto = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return removed.join(totals, "part").select(
        "part", order.alias("filter_order"), "step", (F.col("all") - upto).alias("kept"), F.col("n").alias("removed"),
        (own["fails"] - F.col("n")).alias("redundant"), own["only"].alias("unique_fails"), F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", letter)).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], repeats: str,
    part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``audit_orders`` of ``docs`` under ``filters`` (letter: condition under which a row fails) and, last, the
    filter ``repeats``, which rows fail whose text also stands under a smaller id.

    Parts are the values of ``part_col``; null joins the empty string. A condition that is null counts as passed, and a null text
    as empty. ``labels`` (doc_id, quality, toxic) may miss documents; if it repeats an id, one row that says 1 is
    enough. Repeated rows count one by one and are no copies of each other, having the same id. An empty table has no parts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    # Texts are told apart by 256 bits, so that no text is shuffled.
    hashed = docs.select(
        F.col(id_col).alias("_id"), F.unhex(F.sha2(text, 256)).alias("_text"), F.coalesce(part_col, F.lit("")).alias("part"), bits.alias("mask")
    )
    marked = hashed.join(marks, F.col("_id") == F.col("_labelled"), "left").select(
        "_id", "_text", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("_good", "_toxic")]
    )
    counted = repeats_earlier(marked, ["part", "mask", "_good", "_toxic"])
    full = F.col("mask") + F.when(F.col("repeated"), 1 << len(filters)).otherwise(0)
    share = lambda c: F.sum(F.when(F.col(c), F.col("rows")).otherwise(0))
    masks = counted.groupBy("part", full.alias("mask")).agg(F.sum("rows").alias("n"), share("_good").alias("good"), share("_toxic").alias("toxic"))
    return audit_orders(cut_lineage(masks), [*filters, repeats])
