"""The seeded row hash that drives every split, fold and draw.

``H(seed, purpose, key)`` is the first 15 hexadecimal digits of the MD5 of the
text ``"<seed>:<purpose>:<key>"`` read as a non-negative integer (60 bits). It
depends only on the key, never on partitioning, so samples are reproducible on
any cluster layout, and the same number can be computed in SQL engines.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def row_hash(seed: int | str, purpose: str, key: Column | str) -> Column:
    """H(seed, purpose, key) as a bigint column."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def row_hash_py(seed: int | str, purpose: str, key: int | str) -> int:
    """The same hash in plain Python, for tests and small driver-side draws."""
    digest = hashlib.md5(f"{seed}:{purpose}:{key}".encode()).hexdigest()
    return int(digest[:15], 16)


def row_hash_sql(seed: int | str, purpose: str, key_sql: str) -> str:
    """The same hash as a DuckDB expression over the SQL text ``key_sql``."""
    return (
        f"CAST(concat('0x', substr(md5('{seed}:{purpose}:' || CAST({key_sql} AS VARCHAR)), 1, 15)) AS BIGINT)"
    )
