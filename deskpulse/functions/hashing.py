"""Seeded hashing that does not depend on partitioning or row order.

``seeded_hash(seed, salt, key...)`` is the first 15 hex digits of
``md5('{seed}:{salt}:{key}')`` read as a non-negative bigint.  Every
sampling, split and delay draw uses it with its own salt, so reruns give the
same rows however the data is partitioned, and draws of different steps are
independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, *keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt)]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform_int(seed: int, salt: str, low: int, high: int, *keys) -> Column:
    """An integer in [low, high] drawn from the key's hash."""
    return F.lit(low) + F.pmod(seeded_hash(seed, salt, *keys), F.lit(high - low + 1))
