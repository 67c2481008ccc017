"""Deterministic train/test assignment by hashing a stable key.

``DataFrame.randomSplit`` depends on partitioning and row order, so the same
seed can give different splits on different clusters.  Hashing the key with the
seed gives every row the same side on every run and keeps repeated deliveries
of one record together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) derived from md5(seed:key...) -- uniform and stable."""
    parts = [F.lit(str(seed))] + [
        F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\u0000")) for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def hash_split_label(test_fraction: float, seed: int, *keys: Column | str) -> Column:
    """'test' for about ``test_fraction`` of keys, 'train' for the rest."""
    return F.when(hash_fraction(seed, *keys) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))
