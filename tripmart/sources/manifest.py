"""Build the manifest of monthly files expected by a run and resolve each month to a valid source file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from tripmart.execution import create_local_df, materialize
from tripmart.functions.names import landing_path, source_file_name
from tripmart.periods import Period
from tripmart.schemas import DATE, INT, STRING, schema_of

# Supported source file formats, from most to least preferred.
FILE_FORMATS = ("csv.gz", "csv", "parquet")
DEFAULT_TAXI_TYPES = ("yellow",)

MONTH_KEY = ["taxi_type", "file_month"]
FILE_KEY = [*MONTH_KEY, "file_format"]


class NoUsableSourceError(RuntimeError):
    """Raised when no month in a run has a readable source file."""


def build_month_manifest(
    spark: SparkSession,
    start: str | date | None,
    end: str | date | None,
    taxi_types: Sequence[str] = DEFAULT_TAXI_TYPES,
) -> DataFrame:
    """Return one row per taxi type, file format and calendar month overlapping the inclusive date range."""
    months = Period.of_months(start, end).split("month")
    expected_files = [
        (taxi_type, month.start.date(), file_format, priority)
        for taxi_type in dict.fromkeys(taxi_types)
        for month in months
        for priority, file_format in enumerate(FILE_FORMATS, start=1)
    ]
    schema = schema_of(
        taxi_type=STRING, file_month=DATE, file_format=STRING, priority=INT
    )
    taxi_type, month, file_format = map(col, FILE_KEY)
    return create_local_df(spark, expected_files, schema).select(
        "*",
        source_file_name(taxi_type, month, file_format).alias("file_name"),
        landing_path(taxi_type, month).alias("landing_path"),
    )


def mark_landed(manifest_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``file_id`` to the manifest, leaving it null for files that have not landed."""
    return manifest_df.join(files_df.select(*FILE_KEY, "file_id"), FILE_KEY, "left")


def resolve_sources(manifest_df: DataFrame, audited_files_df: DataFrame) -> DataFrame:
    """Select the highest-priority valid file for each month, using the output of ``lines.audit_files``.

    A month's status is ``resolved``, ``damaged`` if all its files are invalid, or ``missing`` if it has none.
    Unresolved months are only reported, but ``NoUsableSourceError`` is raised if no month is resolved.
    """
    candidate = struct("priority", "file_id", "file_format", "row_count")
    months_df = (
        manifest_df.join(
            audited_files_df.select(*FILE_KEY, "file_id", "sound", "row_count"),
            FILE_KEY,
            "left",
        )
        .groupBy(*MONTH_KEY)
        .agg(
            F.min(when(col("sound"), candidate)).alias("chosen"),
            collect_list(when(~col("sound"), col("priority"))).alias("unsound"),
        )
    )
    status = (
        when(isnotnull("chosen"), "resolved")
        .when(size("unsound") > 0, "damaged")
        .otherwise("missing")
    )
    skipped = F.filter(
        "unsound",
        lambda priority: isnull("chosen") | (priority < col("chosen.priority")),
    )
    resolved_df = materialize(
        months_df.select(
            *MONTH_KEY,
            status.alias("status"),
            "chosen.file_id",
            "chosen.file_format",
            "chosen.row_count",
            size(skipped).alias("skipped_files"),
        )
    )
    if resolved_df.filter("status = 'resolved'").isEmpty():
        raise NoUsableSourceError("No month of the manifest has a sound file")
    return resolved_df


def missing_months(resolved_df: DataFrame) -> DataFrame:
    """Return the unresolved months, with their status and the number of files tried."""
    return resolved_df.filter("status != 'resolved'").select(
        *MONTH_KEY, "status", "skipped_files"
    )
