"""Seeded, partition-independent row hashing.

``seeded_hash`` maps (seed parts, key) to a non-negative 60-bit integer: the first 15
hex digits of the MD5 of ``"part1:part2:...:key"``.  Because it depends only on the key
and the seed, every split, fold and batch built from it is reproducible whatever the
partitioning or row order, and any SQL engine with ``md5`` can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(key: Column | str, *parts: object) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", *[F.lit(str(p)) for p in parts], key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
