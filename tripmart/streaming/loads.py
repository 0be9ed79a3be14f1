"""Streaming jobs that ingest trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tripmart.execution import cached
from tripmart.models.cleaning import clean_trips
from tripmart.models.reports import daily_trips_report
from tripmart.periods import ALL_TIME, Period
from tripmart.plans.elt import Elt
from tripmart.schemas import TAXI_SCHEMAS, TRIP_KEY
from tripmart.sinks.incremental import upsert_latest
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.sources.lines import select_accepted, select_rejected, parse_lines
from tripmart.streaming.runner import BY_BATCH, StreamRun, with_batch_id


@dataclass(frozen=True)
class LineLoader:
    """Loads each incoming line exactly once, as a parsed row in ``trips`` or as raw text in ``quarantine``."""

    warehouse: Warehouse

    @property
    def trips(self) -> Table:
        return self.warehouse.table("streamed_trips", BY_BATCH)

    @property
    def quarantine(self) -> Table:
        return self.warehouse.table("streamed_bad_lines", BY_BATCH)

    def start(
        self, lines_df: DataFrame, files_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Start loading a stream of lines. The static ``files_df`` must list a file before its lines arrive."""
        parsed_df = parse_lines(
            files_df, lines_df, TAXI_SCHEMAS, carry=["source_url", "taxi_type"]
        )

        def route_rows(df: DataFrame, batch_id: int) -> dict[Table, DataFrame]:
            valid_df = select_accepted(df)
            invalid_df = select_rejected(df, "line_id", "file_id")
            return {
                self.trips: with_batch_id(valid_df, batch_id),
                self.quarantine: with_batch_id(invalid_df, batch_id),
            }

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for table, df in route_rows(batch_df, batch_id).items():
                    table.overwrite_partitions(df)

        for table, df in route_rows(parsed_df, 0).items():
            table.create(df.schema)
        return run.start(parsed_df, write_batch)

    def progress(self) -> DataFrame:
        """Return each file's loaded and rejected row counts so far, and the total amount of its loaded trips."""
        loaded_df = self.trips.read().selectExpr(
            "file_id", "true AS loaded", "total_amount"
        )
        return (
            loaded_df.union(
                self.quarantine.read().selectExpr("file_id", "false", "NULL")
            )
            .groupBy("file_id")
            .agg(
                count_if("loaded").alias("loaded_rows"),
                count_if(~col("loaded")).alias("rejected_rows"),
                F.sum("total_amount").alias("total_amount"),
            )
        )


def start_staging(
    elt: Elt, raw: DataFrame, run: StreamRun, window: Period = ALL_TIME
) -> StreamingQuery:
    """Clean a stream of raw trips and upsert it into staging. An older record never overwrites a newer one."""
    trips_df = clean_trips(raw, window)
    elt.staging.create(trips_df.schema)
    return run.start(
        trips_df,
        lambda batch_df, _: upsert_latest(
            elt.staging, batch_df, TRIP_KEY, "extracted_at"
        ),
    )


def start_daily_report(
    elt: Elt,
    raw: DataFrame,
    payments: DataFrame,
    run: StreamRun,
    window: Period = ALL_TIME,
) -> StreamingQuery:
    """Update staging and the daily report, including payment names, from a stream of raw trips.

    An update can move a trip to another group, but never to another day. Recomputing the report for the
    staging partitions affected by a batch therefore retracts superseded records and drops empty groups.
    """
    trips_df = clean_trips(raw, window)
    elt.staging.create(trips_df.schema)
    elt.report.create(daily_trips_report(elt.staging.read(), payments).schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if partitions := upsert_latest(elt.staging, batch_df, TRIP_KEY, "extracted_at"):
            elt.report.overwrite_partitions(
                daily_trips_report(elt.staging.read_partitions(partitions), payments)
            )

    return run.start(trips_df, write_batch)
