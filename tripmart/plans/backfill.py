"""Backfill the raw trip tables over a range of months."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from tripmart.execution import MAX_BATCH_BYTES, cached, run_concurrently
from tripmart.functions.numbers import money_sum
from tripmart.functions.times import month_start
from tripmart.operators.columns import union_all
from tripmart.periods import Period
from tripmart.plans.editions import (
    MISSING,
    WAITING,
    LoadLog,
    MonthLoad,
    load_changed_files,
    read_month_load_states,
)
from tripmart.plans.raw_tables import (
    load_period,
    summarize_loaded_days,
    get_or_create_raw_table,
)
from tripmart.schemas import (
    DATE,
    TAXI_LAYOUTS,
    TAXI_SCHEMAS,
    TAXI_TYPES,
    STRING,
    schema_of,
)
from tripmart.sinks.incremental import replace_where
from tripmart.sinks.ledger import Ledger, read_finished_periods
from tripmart.sinks.partitioning import BY_FILE_MONTH, Partitioning
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.sources.csv_files import CsvFile, list_headers
from tripmart.sources.landing import landed_lines
from tripmart.sources.lines import select_accepted, select_rejected, parse_lines
from tripmart.sources.manifest import MONTH_KEY
from tripmart.sources.monthly import Month, collect_listed_files

log = logging.getLogger(__name__)

_REJECTS_SCHEMA = schema_of(
    file_month=DATE,
    source_url=STRING,
    reason=STRING,
    bad_column=STRING,
    line_text=STRING,
)


@dataclass(frozen=True)
class FileBackfill:
    """Loads gzipped monthly files into the raw tables. Safe to rerun, interrupt or extend to more months.

    Files are decompressed under ``landing_root`` and read through one external table per taxi type. Each
    row is tagged with its ``file_month``, so a corrected file replaces only its own rows.

    A trip is loaded if any run has requested its pickup month, regardless of its source file. Other
    trips are deferred to ``<type>_taxi_waiting`` until their month is requested, so run order does not
    matter. Lines that fail schema validation go to ``<type>_taxi_rejected``.
    """

    warehouse: Warehouse
    landing_root: str
    step_bytes: int = MAX_BATCH_BYTES

    @property
    def _record(self) -> Table:
        return self.warehouse.table("file_loads")

    def rejects(self, taxi_type: str) -> Table:
        return self.warehouse.table(f"{taxi_type}_taxi_rejected", BY_FILE_MONTH)

    def _waiting(self, taxi_type: str) -> Table:
        return self.warehouse.table(f"{taxi_type}_taxi_waiting", BY_FILE_MONTH)

    def run(
        self,
        listing: DataFrame,
        start: str | date,
        end: str | date,
        taxi_types: Sequence[str] = TAXI_TYPES,
        reload: bool = False,
    ) -> dict[Month, MonthLoad]:
        """Load new, incomplete or corrected months from ``start`` through ``end``, or all of them if ``reload``.

        Corrupt or missing files are reported without blocking other months. Returns each month's load state.
        """
        month_starts = [
            month.start.date() for month in Period.of_months(start, end).split("month")
        ]
        requested = [
            (taxi_type, first_day)
            for taxi_type in dict.fromkeys(taxi_types)
            for first_day in month_starts
        ]
        files = [
            file
            for file in collect_listed_files(listing)
            if file.file_format == "csv.gz" and file.month in requested
        ]
        available = {file.month for file in files}
        load_log = LoadLog(self._record)
        for taxi_type in dict.fromkeys(taxi_types):
            self._open_months(
                taxi_type,
                [
                    day
                    for day in month_starts
                    if (taxi_type, day) not in load_log.months
                ],
            )
        for month in requested:
            if load_log.of(month).status == MISSING:
                load_log.change(
                    month, status=WAITING if month in available else MISSING
                )

        load_changed_files(
            load_log,
            files,
            self.landing_root,
            partial(self._write, load_log),
            reload,
            self.step_bytes,
        )
        if missing := [
            month for month in requested if load_log.of(month).status == MISSING
        ]:
            log.warning(
                "No file for %s",
                ", ".join(f"{taxi_type} {day:%Y-%m}" for taxi_type, day in missing),
            )
        return {month: load_log.of(month) for month in requested}

    def outcomes(self, taxi_types: Sequence[str] = TAXI_TYPES) -> DataFrame:
        """Summarize each file month: first-run and current status, trip count, rejected line count and revenue."""
        dfs = []
        for taxi_type in taxi_types:
            key_exprs = (f"'{taxi_type}' AS taxi_type", "file_month")
            trips = get_or_create_raw_table(self.warehouse, taxi_type).read()
            dfs.append(trips.selectExpr(*key_exprs, "true AS trip", "total_amount"))
            dfs.append(
                self.rejects(taxi_type)
                .read()
                .selectExpr(*key_exprs, "false AS trip", "NULL AS total_amount")
            )
        totals = (
            union_all(dfs)
            .groupBy(*MONTH_KEY)
            .agg(
                count_if("trip").alias("trip_count"),
                count_if(~col("trip")).alias("rejected_lines"),
                money_sum("total_amount").alias("revenue"),
            )
        )
        first_status = read_month_load_states(self._record, after_run=1).selectExpr(
            *MONTH_KEY, "status AS first_status"
        )
        final_status = read_month_load_states(self._record).selectExpr(
            *MONTH_KEY, "status AS final_status"
        )
        statuses = first_status.join(
            final_status.filter(col("taxi_type").isin(*taxi_types)), MONTH_KEY, "right"
        )
        return statuses.join(totals, MONTH_KEY, "left").fillna(
            0, ["trip_count", "rejected_lines"]
        )

    def _open_months(self, taxi_type: str, month_starts: Sequence[date]) -> None:
        """Prepare the target tables and load deferred trips for months requested for the first time."""
        raw_table = get_or_create_raw_table(self.warehouse, taxi_type)
        deferred_table = self._waiting(taxi_type)
        raw_table.extend(schema_of(file_month=DATE))
        self.rejects(taxi_type).create(_REJECTS_SCHEMA)
        if month_starts and deferred_table.exists():
            in_months = _by_pickup_month(taxi_type).lies_in(month_starts)
            replace_where(
                raw_table,
                deferred_table.read().filter(in_months),
                in_months & isnotnull("file_month"),
            )

    def _write(
        self,
        load_log: LoadLog,
        landed: Sequence[CsvFile],
        existing_months: Sequence[Month],
    ) -> None:
        spark = self.warehouse.spark

        def write_taxi_type(taxi_type: str) -> None:
            lines = landed_lines(self.warehouse, taxi_type, self.landing_root, landed)
            schema = TAXI_SCHEMAS[taxi_type]
            lineage_columns = ["file_month", "source_url"]
            is_requested = _by_pickup_month(taxi_type).lies_in(
                [day for taxi, day in load_log.months if taxi == taxi_type]
            )
            months_to_replace = [
                day for taxi, day in existing_months if taxi == taxi_type
            ]
            is_stale = (
                col("file_month").isin(months_to_replace) if months_to_replace else None
            )
            with cached(
                parse_lines(
                    list_headers(spark, landed),
                    lines,
                    {taxi_type: schema},
                    lineage_columns,
                )
            ) as parsed:
                trips = select_accepted(parsed).select(*schema.names, "file_month")
                outputs = {
                    get_or_create_raw_table(self.warehouse, taxi_type): trips.filter(
                        is_requested
                    ),
                    self._waiting(taxi_type): trips.filter(~is_requested),
                    self.rejects(taxi_type): select_rejected(parsed, *lineage_columns),
                }
                run_concurrently(
                    spark,
                    [
                        partial(replace_where, table, df, is_stale)
                        for table, df in outputs.items()
                    ],
                )

        run_concurrently(
            spark,
            [
                partial(write_taxi_type, taxi_type)
                for taxi_type in {csv.file.taxi_type for csv in landed}
            ],
        )


def _by_pickup_month(taxi_type: str) -> Partitioning:
    return Partitioning("pickup_month", TAXI_LAYOUTS[taxi_type].pickup, "month")


@dataclass(frozen=True)
class ResumableBackfill:
    """Copies source tables into the raw tables by month and can resume after an interruption.

    Up to ``months_per_step`` consecutive months are batched into one scan of the source. An interruption
    loses at most one batch of work per source.
    """

    warehouse: Warehouse
    sources: Mapping[str, DataFrame]
    months_per_step: int = 12

    @property
    def _record(self) -> Table:
        return self.warehouse.table("finished_loads")

    def run(self, start: str | date, end: str | date) -> None:
        """Load the months from ``start`` through ``end``, skipping those completed by earlier runs."""
        months = Period.of_months(start, end).split("month")
        ledger = Ledger(self._record)

        def load_pending_months(taxi_type: str) -> None:
            for batch in self._steps(ledger.pending(taxi_type, months)):
                self.write(taxi_type, Period(batch[0].start, batch[-1].end))
                ledger.record(taxi_type, batch)

        run_concurrently(
            self.warehouse.spark,
            [partial(load_pending_months, taxi_type) for taxi_type in self.sources],
        )

    def write(self, taxi_type: str, period: Period) -> None:
        """Write a period's trips, overwriting any partial output from an earlier attempt."""
        log.info("Writing the %s trips of %s", taxi_type, period)
        load_period(
            self.warehouse, self.sources[taxi_type], taxi_type, period, reload=True
        )

    def progress(self) -> DataFrame:
        """Return each completed month with the run that completed it and its loaded trip and day counts."""
        join_keys = ["taxi_type", "load_month"]
        monthly_counts = (
            summarize_loaded_days(self.warehouse, list(self.sources))
            .groupBy("taxi_type", month_start(col("pickup_date")).alias("load_month"))
            .agg(F.sum("trip_count").alias("trip_count"), count("*").alias("day_count"))
        )
        finished = read_finished_periods(self._record).selectExpr(
            "subject AS taxi_type",
            "CAST(period_start AS DATE) AS load_month",
            "finished_in_run",
        )
        return (
            finished.join(monthly_counts, join_keys, "left")
            .select(*monthly_counts.columns, "finished_in_run")
            .fillna(0)
        )

    def _steps(self, months: Sequence[Period]) -> Iterator[list[Period]]:
        batch: list[Period] = []
        for month in months:
            if batch and (
                len(batch) == self.months_per_step or batch[-1].end != month.start
            ):
                yield batch
                batch = []
            batch.append(month)
        if batch:
            yield batch
