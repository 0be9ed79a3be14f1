"""Entry points for reporting on duplicate and corrected trips in a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.history import duplicates, versions
from tripmart.models.queries import clean_trips
from tripmart.models.staging import union_taxi_trips
from tripmart.operators.dedup import keep_latest_with_count
from tripmart.schemas import COMPOSITE_KEY
from tripmart.sources.tables import SourceTables


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips on timestamps, locations and fare, returning the latest record and row count per key."""
    return keep_latest_with_count(clean_trips(spark, data_dir), COMPOSITE_KEY)


def near_duplicate_trips(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 10
) -> DataFrame:
    """Find trips redelivered with slightly different timestamps, which exact key matching misses."""
    return duplicates.near_duplicate_trips(
        union_taxi_trips(SourceTables(spark, data_dir).taxis), tolerance_seconds
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw table's distinct trips per month, to size a deduplication job before running it."""
    return duplicates.estimate_distinct_trips(clean_trips(spark, data_dir))


def diff_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts, deletes and updates in each extraction of a source file."""
    return versions.diff_extractions(clean_trips(spark, data_dir))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's version history with validity periods."""
    return versions.trip_version_history(clean_trips(spark, data_dir))


def link_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all versions of each trip into one row, even when corrections changed its key columns."""
    return versions.link_trip_versions(clean_trips(spark, data_dir))
