"""Maintenance jobs for trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from tripmart.functions.numbers import money_sum
from tripmart.operators.joins import join_null_safe
from tripmart.sinks.compaction import TARGET_FILE_BYTES, compact
from tripmart.sinks.warehouse import Table


def compact_trips(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a day-partitioned table of cleaned trips and return trip totals and file counts per partition."""
    file_stats = compact(table, target_bytes).withColumnRenamed(
        "partition", "pickup_date"
    )
    trips_by_day = table.read().groupBy(table.layout.value().alias("pickup_date"))
    daily_totals = trips_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("extracted_at").alias("extraction_count"),
        money_sum("total_amount").alias("revenue"),
    )
    return join_null_safe(daily_totals, file_stats, ["pickup_date"])
