"""Ingest monthly files into the raw trip table, handling multiple formats and schema drift."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tripmart.functions.names import quoted
from tripmart.functions.times import timestamp_ntz_lit
from tripmart.operators.columns import (
    normalize_columns,
    select_typed_columns,
    stringify_timestamps,
    union_with_schema_evolution,
)
from tripmart.operators.joins import broadcast_if_small
from tripmart.periods import DateLike, Period
from tripmart.schemas import INGESTED_TRIPS_SCHEMA, STRING
from tripmart.sinks.warehouse import Table
from tripmart.sources import monthly
from tripmart.sources.choice import (
    ParquetFile,
    select_first_valid_files,
    read_parquet_files,
)
from tripmart.sources.csv_files import CsvFile, list_headers, read_records
from tripmart.sources.lines import header_columns, split_lines
from tripmart.sources.manifest import (
    DEFAULT_TAXI_TYPES,
    NoUsableSourceError,
    build_month_manifest,
)
from tripmart.sources.monthly import MonthlyFile

log = logging.getLogger(__name__)

_RAW_TYPES = {field.name: field.dataType for field in INGESTED_TRIPS_SCHEMA}


@dataclass(frozen=True)
class IngestionResult:
    """The files ingested by a run, and the (taxi type, month) pairs that had no valid file."""

    files: list[MonthlyFile]
    missing_months: list[tuple[str, date]]


def ingest_trips(
    raw_table: Table,
    listing: DataFrame,
    start: str | date | None,
    end: str | date | None,
    taxi_types: Sequence[str] = DEFAULT_TAXI_TYPES,
    extracted_at: DateLike | None = None,
    full_refresh: bool = False,
    quoted_csv: bool = False,
) -> IngestionResult:
    """Append the first valid file for each month from ``start`` through ``end``, with lineage columns.

    Existing rows are preserved, so a rerun appends duplicates. Staging deduplicates them by the latest
    ``extracted_at`` (the current UTC time by default). With ``full_refresh``, the table is overwritten.
    Months without a valid file are reported and skipped; if no month has one, nothing is written.

    With ``quoted_csv``, CSV fields may be double-quoted and contain commas, line breaks and quotes escaped
    by doubling. An unterminated quote makes a file invalid.
    """
    spark = raw_table.spark
    candidates = monthly.collect_listed_files(
        listing, build_month_manifest(spark, start, end, taxi_types)
    )
    sources = select_first_valid_files(spark, candidates, quoted_csv)
    files = [source.file for source in sources]
    if not files:
        raise NoUsableSourceError(
            f"No month from {start} through {end} has a usable file"
        )

    months = [
        month.start.date() for month in Period.of_months(start, end).split("month")
    ]
    expected_months = {
        (taxi_type, month) for taxi_type in taxi_types for month in months
    }
    missing = sorted(expected_months - {file.month for file in files})
    if missing:
        log.warning(
            "No usable file for %s",
            ", ".join(f"{taxi_type} {month:%Y-%m}" for taxi_type, month in missing),
        )

    trips = read_trips(
        spark, sources, extracted_at or datetime.now(UTC).replace(tzinfo=None)
    )
    if full_refresh:
        raw_table.replace(trips)
    else:
        raw_table.append(trips)
    return IngestionResult(files, missing)


def read_trips(
    spark: SparkSession,
    sources: Sequence[CsvFile | ParquetFile],
    extracted_at: DateLike,
) -> DataFrame:
    """Read validated CSV and Parquet files using the raw table's types. New columns are kept as strings."""
    parquet_files = [source for source in sources if isinstance(source, ParquetFile)]
    batches = [
        stringify_timestamps(normalize_columns(df))
        for df in read_parquet_files(spark, parquet_files)
    ]
    if csv_files := [source for source in sources if isinstance(source, CsvFile)]:
        headers = list_headers(spark, csv_files)
        types = {
            name: _RAW_TYPES.get(name, STRING)
            for name in header_columns(source.header_line for source in csv_files)
        }
        batches.append(split_lines(headers, read_records(spark, csv_files), types))
    listing = monthly.build_listing(spark, [source.file for source in sources])
    return union_with_schema_evolution(
        [
            _cast_to_raw_types(add_lineage(batch, listing, extracted_at))
            for batch in batches
        ]
    )


def add_lineage(df: DataFrame, listing: DataFrame, extracted_at: DateLike) -> DataFrame:
    """Replace ``file_id`` with the extraction timestamp, source URL and taxi type."""
    lineage = listing.select(
        "file_id",
        timestamp_ntz_lit(extracted_at).alias("extracted_at"),
        col("source_url").alias("_source_url"),
        "taxi_type",
    )
    trips = df.drop("extracted_at", "_source_url", "taxi_type")
    return trips.join(broadcast_if_small(lineage), "file_id").drop("file_id")


def _cast_to_raw_types(df: DataFrame) -> DataFrame:
    return select_typed_columns(
        df, _RAW_TYPES | {name: STRING for name in df.columns if name not in _RAW_TYPES}
    )


def append_text_batches(
    table: Table, batches: Sequence[DataFrame], lines: DataFrame
) -> DataFrame:
    """Append each batch of validated files as string columns, with schema evolution.

    Returns one row per added column, with the 1-based number of the batch that introduced it and its
    non-null and null row counts.
    """
    first_batch_by_column: dict[str, int] = {}
    for batch_no, files in enumerate(batches, start=1):
        if columns := header_columns(
            row.header_line for row in files.select("header_line").distinct().collect()
        ):
            added_columns = table.append(
                split_lines(files, lines, dict.fromkeys(columns, STRING)).drop(
                    "file_id"
                )
            )
            first_batch_by_column.update(dict.fromkeys(added_columns, batch_no))

    summaries = [
        struct(
            lit(name),
            lit(batch_no),
            count(quoted(name)),
            count("*") - count(quoted(name)),
        )
        for name, batch_no in first_batch_by_column.items()
    ]
    fields = (
        "column_name: string, first_batch: int, filled_rows: bigint, null_rows: bigint"
    )
    table_df = table.read() if first_batch_by_column else lines.limit(0)
    return table_df.agg(
        array(*summaries).cast(f"array<struct<{fields}>>").alias("all")
    ).select(inline("all"))
