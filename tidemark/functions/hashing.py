"""Repeatable pseudo-random values keyed by content, not by row position.

``rand(seed)`` depends on how rows are partitioned, so a rerun on a
different cluster size would draw other values. A keyed fraction is a pure
function of (seed, purpose, key): the first 13 hex digits of an MD5 digest
divided by 2**52, which lies in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_fraction(seed: int, purpose: str, key: Column) -> Column:
    """Fraction in [0, 1) determined by seed, purpose and key."""
    digest = F.md5(F.concat(F.lit(f"{seed}|{purpose}|"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2**52))


def keyed_uniform(seed: int, purpose: str, key: Column, lo: float, hi: float) -> Column:
    """Value in [lo, hi] drawn from the keyed fraction."""
    return F.lit(lo) + keyed_fraction(seed, purpose, key) * F.lit(hi - lo)
