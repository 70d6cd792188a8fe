"""Broadcast hints for join keys, based on row counts.

Spark cannot estimate in advance that a batch of changes has few keys, and would shuffle the entire
large side of the join before finding out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 2_000_000


def is_broadcastable(keys: DataFrame) -> bool:
    """Check whether `keys` has at most `MAX_BROADCAST_KEYS` rows. Assumes narrow rows."""
    return keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_broadcastable` is true; otherwise joins shuffle as usual."""
    return F.broadcast(keys) if is_broadcastable(keys) else keys


def select_distinct_keys(df: DataFrame, *key: str) -> DataFrame:
    """Select distinct values of narrow key columns for a semi or anti join with a large table."""
    return broadcast_if_small(df.select(*key).distinct())
