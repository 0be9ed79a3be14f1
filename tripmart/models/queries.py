"""Compute the models from a directory of source tables without persisting the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import cleaning, reports, staging, star
from tripmart.models.cleaning import HISTORY_END, HISTORY_START
from tripmart.operators import columns
from tripmart.operators.filters import filter_between, filter_equals, filter_not_null
from tripmart.operators.ranks import preview
from tripmart.periods import DateLike, Period
from tripmart.sources.tables import SourceTables


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union staged yellow and green trips, tagged by service type."""
    source = SourceTables(spark, data_dir)
    return star.union_trips(
        staging.stage_taxi(source.yellow, "yellow"),
        staging.stage_taxi(source.green, "green"),
    )


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter vendors that appear in trips, with their names."""
    return star.dim_vendors(union_trips(spark, data_dir))


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the zone lookup."""
    return star.dim_locations(SourceTables(spark, data_dir).zones)


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table, with vendor name, pickup and dropoff zone names, and duration."""
    return star.fct_trips(union_trips(spark, data_dir), dim_locations(spark, data_dir))


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse's main report: revenue and trip count by month, service and pickup zone."""
    return star.monthly_zone_revenue(*star.read_star(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested rows that have a pickup time, typed but not filtered by date or deduplicated."""
    return cleaning.clean_trips(SourceTables(spark, data_dir).ingested)


def join_payment_names(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Return every staged trip with its payment type name."""
    source = SourceTables(spark, data_dir)
    return reports.join_payment_names(
        cleaning.stage_trips(source.ingested, Period.of(start, end)), source.payments
    )


def daily_report_by_payment_name(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Build the daily report with payment type names instead of codes."""
    source = SourceTables(spark, data_dir)
    return reports.daily_trips_report(
        cleaning.stage_trips(source.ingested, Period.of(start, end)), source.payments
    )


def top_payment_types(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Return the ten payment types with the most trips in the daily report."""
    staged_df = cleaning.stage_trips(
        SourceTables(spark, data_dir).ingested, Period.of(start, end)
    )
    return reports.top_payment_types(reports.daily_trips_report(staged_df))


def extract_trips_closed_range(
    spark: SparkSession,
    data_dir: str,
    payment_type: int = 1,
    start: DateLike = "2019-01-01",
    end: DateLike = "2019-12-31",
) -> DataFrame:
    """Return yellow trips of one payment type with non-null vendor and zones, and a pickup in ``[start, end]``."""
    return (
        SourceTables(spark, data_dir)
        .yellow.transform(filter_equals, "payment_type", payment_type)
        .transform(filter_not_null, "vendorid", "pulocationid", "dolocationid")
        .transform(filter_between, "tpep_pickup_datetime", start, end)
    )


def preview_trips(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return a deterministic preview of the earliest yellow trips."""
    return preview(
        SourceTables(spark, data_dir).yellow, limit, order_by=["tpep_pickup_datetime"]
    )


def stringify_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips with timestamps as strings, for loaders that do not support timestamp types."""
    return columns.stringify_timestamps(SourceTables(spark, data_dir).green)
