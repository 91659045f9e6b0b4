"""Mixing sources to target weights by hash thresholds.

Each document has a fixed pseudo-random place, a hash. A source gives all documents
below its threshold, so the mix is a filter: nothing is sorted, and a rerun takes the
same documents. The threshold comes from histograms of words by hash bucket. Only the
bucket in which the budget runs out is cut into finer buckets, until it holds
one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevkit.llm.tables import broadcast_if_small
from sevkit.session import cut_lineage

HASH_BITS, LEVEL_BITS = 60, 12
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    spaced = F.regexp_replace(text, WORDS, "x")
    return F.coalesce(F.length(F.translate(spaced, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def place(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A row's place in [0, 2**60), from its id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)


def targets(totals: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``totals`` (source, weight, source_size) with ``target``: its part of ``share`` times all words.

    Sources share by weight; none gets more than ``most`` times its own size, and what
    it leaves is shared again among the others. That fixes one level of words per
    weight; it is found from sums alone, so any number of sources will do.
    """
    limit = F.lit(most) * F.col("source_size")
    whole = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.lit(level) * F.col("weight")
        row = totals.agg(
            F.count(F.when(at_limit, 1)).alias("full"),
            F.sum(F.when(at_limit, limit)).alias("used"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full = row["full"]
        level = max(0.0, whole - (row["used"] or 0.0)) / row["weight"]
    return totals.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")).cast("double"))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): the rows of ``sized`` (source, size, place) placed below it hold
    about ``budget`` words of their source.

    Each level looks only into the bucket where a source's budget ran out in the level
    before. The document left on the boundary is taken if that comes nearer to the budget.
    """
    state = budgets.select(
        "source", F.col("budget").cast("double").alias("rest"), F.lit(0).cast("long").alias("low"),
        F.lit(1 << HASH_BITS).alias("width"), F.lit(2).cast("long").alias("n"), F.lit(0).cast("long").alias("words"),
    )
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        state = cut_lineage(state)
        live = state.where("n > 1 and rest > 0").select(F.col("source").alias("s"), "rest", "low", "width")
        if live.isEmpty():
            break
        live = broadcast_if_small(live)
        inside = sized["source"].eqNullSafe(live["s"]) & F.col("place").between(F.col("low"), F.col("low") + F.col("width") - 1)
        buckets = sized.join(live, inside).groupBy("s", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("n"), F.first("rest").alias("rest")
        )
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))  # at most 2**12 buckets a source
        edge = (
            buckets.withColumn("rest", F.col("rest") - upto + F.col("words"))
            .where("rest < words")
            .groupBy("s")
            .agg(F.min(F.struct("bucket", "rest", "n", "words")).alias("e"))
            .select("s", "e.*")
        )
        old, new = state.alias("old"), edge.alias("new")
        pick = lambda out, value, done: (
            F.when(F.col("new.bucket").isNotNull(), value)
            .when(F.expr("old.n > 1 and old.rest > 0"), done)  # the budget covers all that was left
            .otherwise(F.col(f"old.{out}")).alias(out)
        )
        state = old.join(new, F.col("old.source").eqNullSafe(F.col("new.s")) & F.col("new.bucket").isNotNull() & F.expr("old.n > 1 and old.rest > 0"), "left").select(
            "old.source",
            pick("rest", F.col("new.rest"), F.lit(0.0)),
            pick("low", F.shiftleft("new.bucket", shift), F.expr("old.low + old.width")),
            pick("width", F.lit(1 << shift), F.lit(0).cast("long")),
            pick("n", F.col("new.n"), F.lit(0).cast("long")),
            pick("words", F.col("new.words"), F.lit(0).cast("long")),
        )
    nearer = (F.col("rest") > 0) & (2 * F.col("rest") >= F.col("words"))
    return state.select("source", (F.col("low") + F.when(nearer, F.col("width")).otherwise(0)).alias("threshold"))


def sized_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, place) of every row: all that planning a mix needs, read from the texts once."""
    return cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), place(id_col, text_col).alias("place"),
    ))


def plan_mix(sized: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target, repeats, threshold), one row for each source in ``weights`` (source, weight).

    A row is taken ``repeats`` times, and once more if its place lies below the threshold.
    Sources without a weight get no row. A source of size 0 has target 0.
    """
    sizes = sized.groupBy(F.col("source").alias("s")).agg(F.sum("size").alias("source_size"))
    totals = cut_lineage(
        weights.join(sizes, F.col("source").eqNullSafe(F.col("s")))
        .select("source", F.col("weight").cast("double").alias("weight"), "source_size")
    )
    aims = targets(totals, share, most).withColumn(
        "repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    cuts = thresholds(sized, aims.select("source", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget")))
    cuts = cuts.withColumnRenamed("source", "s")
    return cut_lineage(
        aims.join(cuts, F.col("source").eqNullSafe(F.col("s")))
        .select("source", "source_size", "target", "repeats", "threshold")
    )


def cyclic_weights(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight): ``weights`` dealt in turn to the sources by code point, null last.

    The window sees one row for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return sized.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"))


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``place``) joined with the plan, and ``copies``: how often the mix takes each."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "_s"))
    return rows.join(plan, rows["source"].eqNullSafe(plan["_s"])).drop("_s").withColumn(
        "copies", F.col("repeats") + (F.col("place") < F.col("threshold")).cast("int")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` (doc_id, text, source and any others), each as often as the mix takes it.

    Null sources form a source of their own. Rows without words count nothing, and are taken
    when their place is. Repeated rows share one place, so they come or stay away together.
    An empty table gives an empty mix.
    """
    sized = sized_rows(docs)
    plan = plan_mix(sized, cyclic_weights(sized, weights), share, most)
    plan = plan.select(F.col("source").alias("_s"), F.col("repeats").alias("_repeats"), F.col("threshold").alias("_threshold"))
    copies = F.col("_repeats") + (place() < F.col("_threshold")).cast("int")
    mixed = docs.join(broadcast_if_small(plan), docs["source"].eqNullSafe(F.col("_s")))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*[docs[c] for c in docs.columns])
