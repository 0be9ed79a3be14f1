"""Dashboard queries that run against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.analytics import demand, estimates, revenue
from tripmart.functions.times import month_start
from tripmart.models.queries import monthly_zone_revenue
from tripmart.models.staging import (
    union_services,
    union_taxi_trips,
    stage_fhv,
    cast_amounts_to_decimal,
)
from tripmart.models.star import dim_locations, read_star
from tripmart.operators.filters import filter_not_null
from tripmart.operators.sampling import stratified_sample
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources.tables import SourceTables


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue and year-over-year growth per service."""
    return revenue.quarterly_revenue_growth(read_star(spark, data_dir).fact)


def top_zones_by_month(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` pickup zones by revenue per month and service, with their revenue share."""
    return revenue.top_zones_by_month(monthly_zone_revenue(spark, data_dir), count)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip counts, revenue and tips by service, pickup borough and pickup zone."""
    return revenue.revenue_rollup(*read_star(spark, data_dir))


def rolling_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per pickup zone, with trailing seven-day and month-to-date totals."""
    return revenue.rolling_zone_revenue(read_star(spark, data_dir).fact)


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 fares per service and month."""
    return revenue.monthly_fare_percentiles(read_star(spark, data_dir).fact)


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix, with mean trip durations and net flows."""
    return demand.zone_pair_flows(*read_star(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup zone, weekday and hour, flagging each zone's peak hour."""
    return demand.hourly_demand_profile(read_star(spark, data_dir).fact)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    return demand.peak_concurrent_trips(
        union_taxi_trips(SourceTables(spark, data_dir).taxis)
    )


def service_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow, green and for-hire pickup counts per zone and month."""
    source = SourceTables(spark, data_dir)
    trips = union_services(
        filter_not_null(union_taxi_trips(source.taxis), "vendor_id"),
        stage_fhv(source.fhv),
    )
    return demand.service_share_by_zone(trips, dim_locations(source.zones))


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity metrics for each for-hire dispatching base."""
    return demand.fhv_base_activity(stage_fhv(SourceTables(spark, data_dir).fhv))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches to a scratch table and merge them to estimate distinct routes per period."""
    sketches = estimates.daily_route_sketches(
        union_taxi_trips(SourceTables(spark, data_dir).taxis)
    )
    sketch_table = (
        Warehouse.scratch(spark).table("daily_route_sketches").replace(sketches)
    )
    return estimates.distinct_routes_by_period(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations per service and pickup zone, including for-hire trips."""
    source = SourceTables(spark, data_dir)
    return estimates.duration_quantiles(
        union_services(union_taxi_trips(source.taxis), stage_fhv(source.fhv))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all trips."""
    return estimates.frequent_routes(
        union_taxi_trips(SourceTables(spark, data_dir).taxis)
    )


def sample_trips_stratified(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of staged trips for development, stratified by service and month."""
    trips = (
        filter_not_null(
            union_taxi_trips(SourceTables(spark, data_dir).taxis), "vendor_id"
        )
        .drop("congestion_surcharge")
        .withColumn("pickup_month", month_start(col("pickup_datetime")))
    )
    return cast_amounts_to_decimal(
        stratified_sample(
            trips, ["service_type", "pickup_month"], one_in, ["payment_type"], seed
        )
    )
