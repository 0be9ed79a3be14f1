"""Load jobs that run against a directory of source tables.

Each job builds its tables in a new scratch warehouse and returns the final result. Incremental jobs
replay history: they load the rows known before a ``cutoff``, then apply the rest as updates.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmart.execution import materialize
from tripmart.functions.times import timestamp_ntz_lit
from tripmart.models import cleaning, reports, staging, star
from tripmart.models.cleaning import FULL_HISTORY, HISTORY_END, HISTORY_START
from tripmart.operators.columns import union_all
from tripmart.operators.dedup import keep_latest
from tripmart.periods import DateLike, Period
from tripmart.plans import star_schema
from tripmart.plans.elt import Elt
from tripmart.plans.ingest import append_text_batches
from tripmart.plans.late_revenue import MonthlyRevenue
from tripmart.plans.raw_tables import load_years, summarize_loaded_days
from tripmart.schemas import COMPOSITE_KEY
from tripmart.sinks.incremental import append_new_rows, delete_insert, merge
from tripmart.sinks.partitioning import BY_PICKUP_DAY, Partitioning
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources.lines import audit_files
from tripmart.sources.tables import SourceTables

CUTOFF = "2022-05-01"
_BY_PICKUP_MONTH = Partitioning("pickup_month", "pickup_datetime", "month")


def load_yearly_periods(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Append full years of yellow and green trips to their day-partitioned tables and return a daily summary."""
    warehouse = Warehouse.scratch(spark)
    load_years(warehouse, SourceTables(spark, data_dir).taxis, years)
    return summarize_loaded_days(warehouse).drop("total_amount")


def stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite yellow staging with trips that have a vendor, using standard column names and decimal amounts."""
    return _write_staging_table(
        "yellow", staging.stage_taxi(SourceTables(spark, data_dir).yellow, "yellow")
    )


def stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite green staging with trips that have a vendor, using standard column names and decimal amounts."""
    return _write_staging_table(
        "green", staging.stage_taxi(SourceTables(spark, data_dir).green, "green")
    )


def stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite for-hire staging with all records, casting string columns to their target types."""
    return _write_staging_table(
        "fhv", staging.stage_fhv(SourceTables(spark, data_dir).fhv)
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the full star schema and return a summary of each model."""
    source = SourceTables(spark, data_dir)
    return star_schema.build_star_schema(
        Warehouse.scratch(spark), source.taxis, source.zones, source.fhv
    ).summary()


def monthly_revenue_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and read monthly zone revenue from the reporting view used by dashboards."""
    source = SourceTables(spark, data_dir)
    return star_schema.build_star_schema(
        Warehouse.scratch(spark), source.taxis, source.zones
    ).report()


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly revenue without store-and-forward trips, then apply them as a late-arriving batch."""
    fact_trips, locations = star.read_star(spark, data_dir)
    revenue = MonthlyRevenue(Warehouse.scratch(spark), locations)
    is_store_and_forward = col("store_and_fwd_flag").eqNullSafe("Y")
    revenue.rebuild(fact_trips.filter(~is_store_and_forward))
    revenue.add_late_trips(
        fact_trips.filter(is_store_and_forward), batch_id="store-and-forward"
    )
    return revenue.read()


def stage_trips(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Overwrite staging with the latest record for each ingested trip in the window, then run its checks."""
    elt = Elt(Warehouse.scratch(spark))
    elt.staging.replace(
        cleaning.stage_trips(
            SourceTables(spark, data_dir).ingested, Period.of(start, end)
        )
    )
    elt.check_staging()
    return elt.staging.read()


def daily_trips_report(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
) -> DataFrame:
    """Overwrite and check the report of trips and revenue per day, taxi type and payment type."""
    elt = Elt(Warehouse.scratch(spark))
    staged_trips = cleaning.stage_trips(
        SourceTables(spark, data_dir).ingested, Period.of(start, end)
    )
    elt.report.replace(reports.daily_trips_report(staged_trips))
    elt.check_report()
    return elt.report.read()


def stage_trips_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = CUTOFF,
    start: DateLike = "2022-02-15 12:00",
    end: DateLike = "2022-05-15 12:00",
) -> DataFrame:
    """Reprocess one window of the staging table, leaving other rows unchanged."""
    raw_trips = SourceTables(spark, data_dir).ingested
    window = Period.of(start, end)
    elt = Elt(Warehouse.scratch(spark), raw_rows=raw_trips)
    elt.staging.replace(
        cleaning.stage_trips(raw_trips.filter(_extracted_before(cutoff)), FULL_HISTORY)
    )
    elt.refresh_staging(window)
    elt.check_staging()
    return elt.staging.read()


def refresh_daily_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = CUTOFF,
    start: DateLike = "2022-03-01",
    end: DateLike = "2022-06-01",
) -> DataFrame:
    """Rebuild a date range of the daily report after new extractions."""
    raw_trips = SourceTables(spark, data_dir).ingested
    warehouse = Warehouse.scratch(spark)
    Elt(warehouse, raw_rows=raw_trips.filter(_extracted_before(cutoff))).rebuild(
        FULL_HISTORY
    )
    elt = Elt(warehouse, raw_rows=raw_trips)
    elt.refresh(Period.of(start, end))
    return elt.report.read()


def rebuild_selected_steps(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = CUTOFF,
    runs: Sequence[tuple[str, DateLike, DateLike, bool]] = (
        ("staging", "2022-02-01", "2022-06-01", False),
        ("report", HISTORY_START, HISTORY_END, False),
        ("staging", "2022-01-01", "2022-02-01", True),
    ),
) -> DataFrame:
    """Fully refresh the selected steps in order, summarizing both tables after each run.

    Each run specifies a step, the start and end of its window, and whether to include downstream steps.
    """
    raw_trips = SourceTables(spark, data_dir).ingested
    warehouse = Warehouse.scratch(spark)
    Elt(warehouse, raw_rows=raw_trips.filter(_extracted_before(cutoff))).rebuild(
        FULL_HISTORY
    )
    elt = Elt(warehouse, raw_rows=raw_trips)
    summaries = []
    for run_no, (step, start, end, downstream) in enumerate(runs, start=1):
        elt.build(step, Period.of(start, end), downstream, full_refresh=True)
        summaries.append(
            materialize(elt.contents().select(lit(run_no).alias("run_no"), "*"))
        )
    return union_all(summaries)


def merge_trips(
    spark: SparkSession, data_dir: str, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Upsert newly extracted trips on the composite key, recording each row's merge action."""
    existing_trips, new_trips = (
        keep_latest(trips, COMPOSITE_KEY)
        for trips in _split_history(spark, data_dir, cutoff)
    )
    target = Warehouse.scratch(spark).table("trips", BY_PICKUP_DAY)
    target.replace(existing_trips.withColumn("merge_action", lit("kept")))
    merge(target, new_trips, COMPOSITE_KEY, action_column="merge_action")
    return target.read()


def delete_insert_trips(
    spark: SparkSession, data_dir: str, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Replace all rows from re-extracted source files using delete+insert."""
    existing_trips, new_trips = _split_history(spark, data_dir, cutoff)
    target = (
        Warehouse.scratch(spark)
        .table("trips", _BY_PICKUP_MONTH)
        .replace(existing_trips)
    )
    delete_insert(target, new_trips, ["_source_url"])
    return target.read()


def load_new_by_fingerprint(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2020-01-01"
) -> DataFrame:
    """Load yellow trips before the cutoff, then all yellow trips twice, deduplicating by row fingerprint."""
    trips = SourceTables(spark, data_dir).yellow
    table = Warehouse.scratch(spark).table("distinct_trips")
    initial_trips = trips.filter(
        col("tpep_pickup_datetime") < timestamp_ntz_lit(cutoff)
    )
    for load_no, batch in enumerate((initial_trips, trips, trips), start=1):
        append_new_rows(
            table, batch.withColumn("load_no", lit(load_no)), identity=trips.columns
        )
    return table.read()


def append_evolving_schema(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2019-02-01"
) -> DataFrame:
    """Append pre-cutoff yellow files, later yellow files and then all other files, with schema evolution."""
    source = SourceTables(spark, data_dir)
    valid_files = materialize(
        audit_files(source.landed_files, source.landed_lines).filter("sound")
    )
    is_yellow = col("taxi_type") == "yellow"
    before_cutoff = col("file_month") < timestamp_ntz_lit(cutoff)
    batches = [
        valid_files.filter(is_yellow & before_cutoff),
        valid_files.filter(is_yellow & ~before_cutoff),
        valid_files.filter(~is_yellow),
    ]
    return append_text_batches(
        Warehouse.scratch(spark).table("raw_text"), batches, source.landed_lines
    )


def _write_staging_table(service: str, df: DataFrame) -> DataFrame:
    return (
        star_schema.staging_table(Warehouse.scratch(df.sparkSession), service)
        .replace(df)
        .read()
    )


def _extracted_before(cutoff: DateLike) -> Column:
    return col("extracted_at") < timestamp_ntz_lit(cutoff)


def _split_history(
    spark: SparkSession, data_dir: str, cutoff: DateLike
) -> tuple[DataFrame, DataFrame]:
    trips = cleaning.clean_trips(SourceTables(spark, data_dir).ingested)
    return trips.filter(_extracted_before(cutoff)), trips.filter(
        ~_extracted_before(cutoff)
    )
