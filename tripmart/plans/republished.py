"""Sync a trip table with a directory of monthly files that may be republished with corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when

from tripmart.execution import cached, run_concurrently
from tripmart.functions.numbers import money_sum
from tripmart.models.cleaning import CLEAN_TRIPS_SCHEMA, typed_column
from tripmart.plans.editions import (
    LoadLog,
    MonthLoad,
    load_changed_files,
    read_month_load_states,
)
from tripmart.schemas import DATE, INGESTED_TRIPS_SCHEMA, TAXI_TYPES, STRING, schema_of
from tripmart.sinks.incremental import replace_where
from tripmart.sinks.partitioning import BY_FILE_MONTH, BY_PICKUP_DAY
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.sources.csv_files import CsvFile, list_headers, read_records
from tripmart.sources.lines import WRONG_FIELD_COUNT, field_count, split_lines
from tripmart.sources.manifest import MONTH_KEY
from tripmart.sources.monthly import Month, list_monthly_files, collect_listed_files

NO_PICKUP = "no_pickup"

_LINEAGE_TYPES = {"_source_url": STRING, "taxi_type": STRING, "file_month": DATE}
_PUBLISHED_TYPES = {
    field.name: field.dataType
    for field in INGESTED_TRIPS_SCHEMA
    if field.name not in _LINEAGE_TYPES
}
_TRIPS_SCHEMA = schema_of(
    **{field.name: field.dataType for field in CLEAN_TRIPS_SCHEMA} | _LINEAGE_TYPES
)
_REJECTS_SCHEMA = schema_of(**_LINEAGE_TYPES, reason=STRING, line_text=STRING)


@dataclass(frozen=True)
class PublishedTrips:
    """Cleaned ``trips`` (any pickup year) and ``rejects`` from the current version of each yellow and green file."""

    warehouse: Warehouse

    @property
    def trips(self) -> Table:
        return self.warehouse.table("published_trips", BY_PICKUP_DAY)

    @property
    def rejects(self) -> Table:
        """Quarantine table for lines with the wrong field count or no parseable pickup time."""
        return self.warehouse.table("published_rejects", BY_FILE_MONTH)

    @property
    def _record(self) -> Table:
        return self.warehouse.table("published_editions")

    def sync(
        self, source_dir: str, landing_root: str, run_no: int | None = None
    ) -> dict[Month, MonthLoad]:
        """Load new and corrected gzipped files from ``source_dir`` and return each month's load state.

        A new file version replaces all rows from the previous one, regardless of pickup date. Rows from
        other files are preserved.
        """
        self.trips.create(_TRIPS_SCHEMA)
        self.rejects.create(_REJECTS_SCHEMA)
        listing = list_monthly_files(self.warehouse.spark, source_dir)
        files = collect_listed_files(
            listing.filter(col("taxi_type").isin(*TAXI_TYPES)).filter(
                "file_format = 'csv.gz'"
            )
        )
        load_log = LoadLog(self._record, run_no)
        load_changed_files(load_log, files, landing_root, self._write)
        return load_log.months

    def rows_per_file_and_day(self) -> DataFrame:
        """Return the row count, revenue and load run number per file and pickup date (null for rejects)."""
        trips = self.trips.read().selectExpr(
            *MONTH_KEY, "CAST(pickup_datetime AS DATE) AS pickup_date", "total_amount"
        )
        daily_totals = (
            trips.unionByName(
                self.rejects.read().select(*MONTH_KEY), allowMissingColumns=True
            )
            .groupBy(*MONTH_KEY, "pickup_date")
            .agg(
                count("*").alias("row_count"),
                money_sum("total_amount").alias("revenue"),
            )
        )
        runs = read_month_load_states(self._record).select(*MONTH_KEY, "loaded_in_run")
        return daily_totals.join(runs, MONTH_KEY).withColumn(
            "file_month", expr("left(string(file_month), 7)")
        )

    def _write(
        self, landed_files: Sequence[CsvFile], months_to_replace: Sequence[Month]
    ) -> None:
        spark = self.warehouse.spark
        headers = list_headers(spark, landed_files).withColumnRenamed(
            "source_url", "_source_url"
        )
        passthrough_columns = [*_LINEAGE_TYPES, "header_line", "line_text"]
        raw_df = split_lines(
            headers,
            read_records(spark, landed_files),
            _PUBLISHED_TYPES,
            passthrough_columns,
        )
        is_malformed = field_count("line_text") != field_count("header_line")
        reject_reason = when(is_malformed, WRONG_FIELD_COUNT).when(
            isnull("pickup_datetime"), NO_PICKUP
        )
        typed_df = raw_df.withColumns(
            {name: typed_column(raw_df, name) for name in CLEAN_TRIPS_SCHEMA.names}
        )
        classified_df = typed_df.withColumn("reason", reject_reason).selectExpr(
            *_TRIPS_SCHEMA.names,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )

        month_filters = [
            (col("taxi_type") == taxi_type) & (col("file_month") == month)
            for taxi_type, month in months_to_replace
        ]
        replace_condition = reduce(or_, month_filters) if month_filters else None
        with cached(classified_df):
            trips = classified_df.filter("reason IS NULL")
            rejects = classified_df.filter("reason IS NOT NULL")
            outputs = {
                self.trips: trips.select(*_TRIPS_SCHEMA.names),
                self.rejects: rejects.select(*_REJECTS_SCHEMA.names),
            }
            run_concurrently(
                spark,
                [
                    partial(replace_where, table, df, replace_condition)
                    for table, df in outputs.items()
                ],
            )
