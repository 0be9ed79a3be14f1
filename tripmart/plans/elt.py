"""Windowed ELT pipeline: raw trips to staging to the daily report, with post-write data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, explode, lit, sequence

from tripmart.execution import run_concurrently
from tripmart.functions.times import trip_date
from tripmart.models.cleaning import INGESTED_PICKUP_SQL, stage_trips
from tripmart.models.reports import daily_trips_report
from tripmart.periods import Granularity, DateLike, Period
from tripmart.plans.ingest import IngestionResult, ingest_trips
from tripmart.quality.checks import CheckResult, check_table
from tripmart.quality.suites import REPORT_CHECKS, STAGING_CHECKS
from tripmart.sinks.incremental import replace_window
from tripmart.sinks.ledger import LEDGER_SCHEMA, Ledger, read_finished_periods
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.sources.manifest import DEFAULT_TAXI_TYPES

# Transformation steps in dependency order. Each builds its table from the preceding one.
STEPS = ("staging", "report")
_WINDOW_LEDGER_SUBJECT = "staging and report"


@dataclass(frozen=True)
class EltRunResult:
    """Ingestion and data quality results of a pipeline run."""

    ingestion: IngestionResult
    checks: list[CheckResult]


@dataclass(frozen=True)
class Elt:
    """Pipeline that loads the raw, staging and report tables. Failed checks do not remove rows.

    All three tables are partitioned by pickup time, so a refresh reads and rewrites only the affected
    partitions. Set ``grain`` to match the schedule, and do not change it once the tables exist. Pass
    ``raw_rows`` to stage externally ingested rows instead of the raw table.
    """

    warehouse: Warehouse
    grain: Granularity = "month"
    raw_rows: DataFrame | None = None

    @property
    def raw(self) -> Table:
        return self.warehouse.table("ingested_trips", self._by(INGESTED_PICKUP_SQL))

    @property
    def staging(self) -> Table:
        return self.warehouse.table("staged_trips", self._by("pickup_datetime"))

    @property
    def report(self) -> Table:
        return self.warehouse.table("daily_trips_report", self._by("trip_date"))

    @property
    def _record(self) -> Table:
        return self.warehouse.table("finished_windows")

    @property
    def _builds(self) -> Table:
        return self.warehouse.table("finished_builds")

    def _by(self, time_expr: str) -> Partitioning:
        return Partitioning(f"pickup_{self.grain}", time_expr, self.grain)

    def _staged(self, window: Period) -> DataFrame:
        if self.raw_rows is not None:
            return stage_trips(self.raw_rows, window)
        # Include the null partition, which holds rows whose pickup column has a different name.
        return stage_trips(
            self.raw.read_partitions([*self.raw.layout.overlapping(window), None]),
            window,
        )

    def run(
        self,
        listing: DataFrame,
        start: str | date | None,
        end: str | date | None,
        taxi_types: Sequence[str] = DEFAULT_TAXI_TYPES,
        full_refresh: bool = False,
        extracted_at: DateLike | None = None,
        quoted_csv: bool = False,
    ) -> EltRunResult:
        """Ingest the months spanned by the dates, then rebuild staging and report for ``[start, end)``.

        Both tables then contain only that window. To preserve the rest of their history, ingest and
        then call ``refresh``.
        """
        window = Period.of_days(start, end)
        ingestion = ingest_trips(
            self.raw,
            listing,
            start,
            end,
            taxi_types,
            extracted_at,
            full_refresh,
            quoted_csv,
        )
        self.rebuild(window)
        return EltRunResult(ingestion, self.check())

    def rebuild(self, window: Period) -> None:
        """Overwrite the staging and report tables using only the trips in the window."""
        self.refresh_staging(window, full_refresh=True)
        self.refresh_report(window, full_refresh=True)

    def build(
        self,
        step: str,
        window: Period,
        downstream: bool = False,
        full_refresh: bool = False,
    ) -> list[CheckResult]:
        """Build one of ``STEPS`` from its upstream table, optionally followed by its ``downstream`` steps.

        With ``full_refresh``, rows outside the window are dropped; otherwise they are preserved. No source
        files are read and no other tables are updated, even if stale. Each built table is checked in full.
        """
        if step not in STEPS:
            raise ValueError(
                f"The step must be one of {', '.join(STEPS)}, not {step!r}"
            )
        upstream = self.raw if step == "staging" else self.staging
        if not (upstream.exists() or step == "staging" and self.raw_rows is not None):
            raise ValueError(
                f"The step {step} needs the table {upstream.name}, which does not exist"
            )

        ledger, results = Ledger(self._builds), []
        for current_step in STEPS[STEPS.index(step) :] if downstream else [step]:
            if current_step == "staging":
                self.refresh_staging(window, full_refresh)
                results += self.check_staging()
            else:
                self.refresh_report(window, full_refresh)
                results += self.check_report()
            ledger.record(current_step, [window])
        return results

    def contents(self) -> DataFrame:
        """Count rows, trips and passengers per step, taxi type and day, with the last ``build`` run (0 if none)."""
        staging_df = self.staging.read().selectExpr(
            "'staging' AS table_name",
            "taxi_type",
            "CAST(pickup_datetime AS DATE) AS trip_date",
            "1 AS trips",
            "passenger_count",
        )
        report_df = self.report.read().selectExpr(
            "'report'", "taxi_type", "trip_date", "trip_count", "total_passengers"
        )
        self._builds.create(LEDGER_SCHEMA)
        latest_builds = (
            self._builds.read()
            .groupBy("subject")
            .agg(F.max("finished_in_run"))
            .toDF("table_name", "built_in_run")
        )
        daily_totals = (
            staging_df.union(report_df)
            .groupBy("table_name", "taxi_type", "trip_date")
            .agg(
                count("*").alias("row_count"),
                F.sum("trips").alias("trip_count"),
                F.sum("passenger_count").alias("total_passengers"),
            )
        )
        return daily_totals.join(latest_builds, "table_name", "left").fillna(
            {"built_in_run": 0}
        )

    def refresh(self, window: Period) -> list[CheckResult]:
        """Reprocess a window in staging and then the report, preserving other rows, and check both tables."""
        self.refresh_staging(window)
        self.refresh_report(window)
        return self.check()

    def refresh_staging(self, window: Period, full_refresh: bool = False) -> None:
        """Restage a window to pick up late-arriving and corrected trips. ``full_refresh`` drops all other rows."""
        _refresh_table(self.staging, self._staged(window), window, full_refresh)

    def refresh_report(self, window: Period, full_refresh: bool = False) -> None:
        """Recompute report days that overlap the window from staging. ``full_refresh`` drops all other days."""
        day_window = window.widened("day")
        _refresh_table(
            self.report,
            daily_trips_report(self.staging.read_window(day_window)),
            day_window,
            full_refresh,
        )

    def check(self) -> list[CheckResult]:
        """Run data quality checks on the full staging and report tables without modifying them."""
        return list(
            chain.from_iterable(
                run_concurrently(
                    self.warehouse.spark, [self.check_staging, self.check_report]
                )
            )
        )

    def check_staging(self) -> list[CheckResult]:
        """Check staged trips for null pickup times and negative totals."""
        return check_table(self.staging, STAGING_CHECKS)

    def check_report(self) -> list[CheckResult]:
        """Check for report rows with no trips or a negative measure."""
        return check_table(self.report, REPORT_CHECKS)

    def catch_up(
        self, start: str | date | None, end: str | date | None
    ) -> list[CheckResult]:
        """Backfill each pending day or month of ``[start, end)`` in order, then run the checks.

        A window is marked complete only after both tables are written, so it is reprocessed if a run
        is interrupted between the two writes.
        """
        ledger = Ledger(self._record)
        pending_windows = ledger.pending(
            _WINDOW_LEDGER_SUBJECT, Period.of_days(start, end).split(self.grain)
        )
        for window in pending_windows:
            self.refresh_staging(window)
            self.refresh_report(window)
            ledger.record(_WINDOW_LEDGER_SUBJECT, [window])
        return self.check() if pending_windows else []

    def progress(self) -> DataFrame:
        """Return each window completed by ``catch_up``, with its run number and row counts in both tables."""
        staging_counts = (
            self.staging.read()
            .groupBy(trip_date(col("pickup_datetime")).alias("trip_date"))
            .agg(count("*").alias("staged_rows"))
        )
        report_counts = (
            self.report.read()
            .groupBy("trip_date")
            .agg(
                count("*").alias("report_rows"),
                F.sum("trip_count").alias("reported_trips"),
            )
        )
        start_date = trip_date(col("period_start"))
        end_date = trip_date(col("period_end"))
        completed_days = read_finished_periods(self._record).select(
            start_date.alias("window_start"),
            "period_end",
            "finished_in_run",
            explode(sequence(start_date, date_sub(end_date, 1))).alias("trip_date"),
        )
        count_columns = ("staged_rows", "report_rows", "reported_trips")
        return (
            completed_days.join(staging_counts, "trip_date", "left")
            .join(report_counts, "trip_date", "left")
            .groupBy("window_start", "period_end", "finished_in_run")
            .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns])
            .select("window_start", *count_columns, "finished_in_run")
        )


def _refresh_table(
    table: Table, df: DataFrame, window: Period, full_refresh: bool
) -> None:
    if full_refresh:
        table.replace(df)
    else:
        replace_window(table, df, window)
