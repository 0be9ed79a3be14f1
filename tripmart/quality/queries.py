"""Data quality jobs that run on a directory of source tables. Output tables go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.cleaning import (
    HISTORY_END,
    HISTORY_START,
    clean_trips,
    stage_trips,
)
from tripmart.models.reports import daily_trips_report
from tripmart.models.staging import union_services, union_taxi_trips, stage_fhv
from tripmart.models.star import dim_locations, read_star
from tripmart.operators.filters import filter_not_null
from tripmart.periods import DateLike, Period
from tripmart.quality import anomalies, gates, integrity, reconciliation, suites
from tripmart.quality.checks import run_checks
from tripmart.quality.profiling import profile_columns
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources.tables import SourceTables


def check_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid payment codes in staged yellow and green trips."""
    trips = union_taxi_trips(SourceTables(spark, data_dir).taxis)
    return integrity.find_invalid_payment_codes(filter_not_null(trips, "vendor_id"))


def check_staged_trips(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Write the staged trips to a table, then run the staging checks on it."""
    staged_df = stage_trips(
        SourceTables(spark, data_dir).ingested, Period.of(start, end)
    )
    staged_table = Warehouse.scratch(spark).table("staged_trips").replace(staged_df)
    return run_checks(staged_table.read(), suites.STAGING_CHECKS)


def check_daily_report(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Write the daily report to a table, then run the column and primary key checks on it."""
    report_df = daily_trips_report(
        stage_trips(SourceTables(spark, data_dir).ingested, Period.of(start, end))
    )
    report_table = (
        Warehouse.scratch(spark).table("daily_trips_report").replace(report_df)
    )
    return run_checks(
        report_table.read(), (*suites.REPORT_CHECKS, suites.REPORT_KEY_CHECK)
    )


def check_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check three candidate trip keys for nulls and duplicates within each ingestion run."""
    trips = clean_trips(SourceTables(spark, data_dir).ingested)
    return integrity.check_candidate_keys(
        trips, integrity.CANDIDATE_KEYS, within="extracted_at"
    )


def check_location_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location ids in yellow, green and for-hire trips that have no match in the zone lookup."""
    source = SourceTables(spark, data_dir)
    trips = union_services(union_taxi_trips(source.taxis), stage_fhv(source.fhv))
    return integrity.find_unresolved_locations(trips, dim_locations(source.zones))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ingested rows into valid and quarantine tables, and return row counts by outcome."""
    warehouse = Warehouse.scratch(spark)
    raw_df = SourceTables(spark, data_dir).ingested
    return gates.quarantine_invalid_trips(
        raw_df, warehouse.table("valid_trips"), warehouse.table("invalid_trips")
    )


def publish_checked_report(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Publish the days of the daily report that pass its checks, and quarantine the rest."""
    warehouse = Warehouse.scratch(spark)
    report_df = daily_trips_report(
        stage_trips(SourceTables(spark, data_dir).ingested, Period.of(start, end))
    )
    return gates.publish_checked_days(
        report_df, warehouse.table("published_days"), warehouse.table("held_back_days")
    )


def reconcile_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw trip counts with fact table row counts, by service and month."""
    source = SourceTables(spark, data_dir)
    return reconciliation.reconcile_fact_rows(
        union_taxi_trips(source.taxis), dim_locations(source.zones)
    )


def reconcile_fare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much billed totals differ from the sum of their charges."""
    return reconciliation.reconcile_fare_components(
        union_taxi_trips(SourceTables(spark, data_dir).taxis)
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds (negative totals) to the charges they reverse."""
    return reconciliation.match_refunds(
        union_taxi_trips(SourceTables(spark, data_dir).taxis)
    )


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and numeric ranges per column of the raw yellow and green tables."""
    source = SourceTables(spark, data_dir)
    return profile_columns(
        {name: source.read(name) for name in ("yellow_tripdata", "green_tripdata")}
    )


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2019-01-01",
    end: DateLike = "2021-01-01",
) -> DataFrame:
    """Return daily trip volumes, flagging days that are missing or deviate sharply from recent weeks."""
    return anomalies.daily_volume_anomalies(
        union_taxi_trips(SourceTables(spark, data_dir).taxis), Period.of(start, end)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return anomalies.route_fare_outliers(read_star(spark, data_dir).fact)
