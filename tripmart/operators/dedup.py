"""Deduplicate rows by key.

Each operator reduces a key to one row per input partition before the shuffle, so a skewed key with
a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnull,
    struct,
)

from tripmart.functions.times import EPOCH, timestamp_ntz_lit
from tripmart.schemas import TIMESTAMP_NTZ


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are treated as equal."""
    row_number = F.row_number().over(
        Window.partitionBy(*order_keys_timestamps_first(rows, keys)).orderBy(*order)
    )
    # Spark optimizes this filter into a per-key limit on both sides of the shuffle.
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_latest(
    rows: DataFrame, keys: Sequence[str], version_column: str = "extracted_at"
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_column``.

    Ties are broken by the remaining columns in ascending order with nulls last, so the result does
    not depend on the order or partitioning of the input.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, version_column)]
    return first_per_key(
        rows, keys, [desc_nulls_last(version_column), *map(asc_nulls_last, tiebreakers)]
    )


def keep_latest_with_count(
    rows: DataFrame, keys: Sequence[str], version_column: str = "extracted_at"
) -> DataFrame:
    """Deduplicate like ``keep_latest`` and add ``copy_count``, the number of input rows per key.

    ``version_column`` must be a timestamp. Uses an aggregation because a window count would shuffle
    all rows of a key to a single task.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, version_column)]
    age = timestamp_ntz_lit(EPOCH) - col(version_column)
    nulls_last = [expr for name in tiebreakers for expr in (isnull(name), col(name))]
    latest = F.min(struct(isnull(version_column), age, version_column, *nulls_last))
    aggregated = rows.groupBy(*order_keys_timestamps_first(rows, keys)).agg(
        latest.alias("_best"), count("*").alias("copy_count")
    )
    return aggregated.select(
        *[name if name in keys else f"_best.{name}" for name in rows.columns],
        "copy_count",
    )


def order_keys_timestamps_first(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys with timestamps first. Spark sorts fastest when the leading column has high cardinality."""
    return sorted(keys, key=lambda key: rows.schema[key].dataType != TIMESTAMP_NTZ)
