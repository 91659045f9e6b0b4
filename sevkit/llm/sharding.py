"""Placing documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size
is prime. The shards take turns, each claiming its next free slot, until the table
is full. So every shard owns nearly the same number of slots, and adding or removing
one shard moves little more than its own share of the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well above any usual shard count; slots per shard differ by one at most.
SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot. ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"between 1 and {slots} shards are needed, not {len(shards)}")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(str(name).encode()).digest()
        place.append(int.from_bytes(digest[:8]) % slots)
        step.append(int.from_bytes(digest[8:16]) % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): the lookup table as a DataFrame of ``slots`` rows."""
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",").cast("array<int>")
    return spark.range(slots).select(
        F.col("id").cast("int").alias("slot"), F.get(owners, F.col("id").cast("int")).alias("shard")
    )


def assign_shards(
    docs: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), slots: int = SLOTS
) -> DataFrame:
    """``docs`` with an int column ``shard``, the index of the shard that each row belongs on.

    A row's slot is a hash of ``keys`` alone, so repeated rows meet on one shard
    and a rerun places every row as before. Rows whose keys are all null share a slot;
    a further key, such as the text, spreads them. An own column named ``shard`` is
    replaced. No row moves: the table has a fixed size and is broadcast.
    """
    table = slot_table(docs.sparkSession, shards, slots).withColumnRenamed("slot", "_slot")
    slot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("_slot", slot).join(F.broadcast(table), "_slot").drop("_slot")
