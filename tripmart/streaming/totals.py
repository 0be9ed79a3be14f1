"""Streaming jobs that maintain running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tripmart.execution import cached
from tripmart.models import star
from tripmart.models.cleaning import typed_column
from tripmart.models.staging import stage_taxi
from tripmart.operators.filters import filter_window
from tripmart.periods import Period
from tripmart.quality.suites import ACCEPTED_PAYMENT_CODES
from tripmart.sinks.incremental import delete_insert
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.streaming.runner import StreamRun


def start_zone_revenue(
    table: Table,
    yellow: DataFrame,
    green: DataFrame,
    locations: DataFrame,
    run: StreamRun,
) -> StreamingQuery:
    """Start a query that aggregates monthly revenue per zone from the raw yellow and green trip streams."""
    trips = star.union_trips(stage_taxi(yellow, "yellow"), stage_taxi(green, "green"))
    return _overwrite_after_each_batch(
        table,
        star.monthly_zone_revenue(star.fct_trips(trips, locations), locations),
        run,
    )


def start_quality_monitor(
    table: Table, raw: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start a query that counts data quality violations per file extraction, upstream of staging."""
    return _overwrite_after_each_batch(table, count_violations_per_fetch(raw), run)


def count_violations_per_fetch(raw: DataFrame) -> DataFrame:
    """Count rows, missing pickup times, negative totals and invalid payment codes per file extraction."""
    payment_type = col("payment_type")
    return (
        raw.groupBy("_source_url", "extracted_at")
        .agg(
            count("*").alias("row_count"),
            count_if(typed_column(raw, "pickup_datetime").isNull()).alias("no_pickup"),
            count_if(col("total_amount") < 0).alias("negative_totals"),
            count_if(
                ~isnan(payment_type) & ~payment_type.isin(*ACCEPTED_PAYMENT_CODES)
            ).alias("bad_payment_codes"),
        )
        .withColumn(
            "passed", expr("no_pickup + negative_totals + bad_payment_codes = 0")
        )
    )


def demand_table(warehouse: Warehouse) -> Table:
    """Return the table of pickup counts per borough and sliding window."""
    return warehouse.table(
        "demand_windows", Partitioning("window_month", "window_start", "month")
    )


def start_demand_windows(
    table: Table, trips: DataFrame, locations: DataFrame, period: Period, run: StreamRun
) -> StreamingQuery:
    """Update ``demand_windows`` from a stream of conformed trips, rewriting only the affected month partitions."""
    demand_df = demand_windows(
        filter_window(trips, "pickup_datetime", period), locations
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        with cached(updates_df):
            delete_insert(table, updates_df, ["window_start", "borough"])

    table.create(demand_df.schema)
    return run.start(demand_df, write_batch, "update")


def demand_windows(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Count pickups and passengers per borough in one-hour windows that slide every 30 minutes."""
    return (
        star.join_location(trips, locations, "pu_location_id", borough="borough")
        .groupBy(window("pickup_datetime", "1 hour", "30 minutes"), "borough")
        .agg(
            count("*").alias("trip_count"),
            coalesce(F.sum("passenger_count"), lit(0)).alias("passengers"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "borough",
            "trip_count",
            "passengers",
        )
    )


def _overwrite_after_each_batch(
    table: Table, totals_df: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Overwrite the table on each micro-batch. For small aggregates, this is cheaper than merging changed rows."""
    table.create(totals_df.schema)
    return run.start(
        totals_df,
        lambda batch_df, _: table.overwrite(batch_df.hint("rebalance")),
        "complete",
    )
