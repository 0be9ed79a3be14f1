"""Size-aware broadcast hints and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, equal_null

MAX_BROADCAST_BYTES = 10 * 2**20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold.

    Does not trigger a job. The estimate assumes that filters and aggregations keep all rows, so a
    small result derived from a large table only qualifies once it is materialized.
    """
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small enough. Larger lookups fall back to a shuffle join."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. Join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        equal_null(left_key, right_key) for left_key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
