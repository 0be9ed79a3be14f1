"""Reports on landed files, built from the ``landed_files`` and ``landed_lines`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import TAXI_SCHEMAS, TAXI_TYPES
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources import headers, lines, manifest
from tripmart.sources.tables import SourceTables


def month_manifest(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-01-15",
    end: str = "2021-04-01",
    taxi_types: Sequence[str] = TAXI_TYPES,
) -> DataFrame:
    """Return the expected files for a date range with their priority, marking those that have landed."""
    manifest_df = manifest.build_month_manifest(spark, start, end, taxi_types)
    return manifest.mark_landed(manifest_df, SourceTables(spark, data_dir).landed_files)


def resolve_sources(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-01-01",
    end: str = "2021-04-01",
    taxi_types: Sequence[str] = TAXI_TYPES,
) -> DataFrame:
    """Select each month's highest-priority parsable file, or flag the month as ``missing`` or ``damaged``."""
    tables = SourceTables(spark, data_dir)
    audited_df = lines.audit_files(tables.landed_files, tables.landed_lines)
    return manifest.resolve_sources(
        manifest.build_month_manifest(spark, start, end, taxi_types), audited_df
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that must be fetched again because no valid file has landed."""
    return manifest.missing_months(resolve_sources(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landed lines that fail to parse against their schema, with the rejection reason."""
    tables = SourceTables(spark, data_dir)
    parsed_df = lines.parse_lines(
        tables.landed_files, tables.landed_lines, TAXI_SCHEMAS
    )
    quarantine = Warehouse.scratch(spark).table("rejected_lines")
    return quarantine.replace(
        lines.select_rejected(parsed_df, "line_id", "file_id")
    ).read()


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed CSV file to reveal schema drift between months."""
    tables = SourceTables(spark, data_dir)
    csv_files_df = tables.landed_files.filter("file_format IN ('csv', 'csv.gz')")
    return headers.infer_column_types(csv_files_df, tables.landed_lines)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column name variant with its snake_case form and the months that use it."""
    return headers.column_spellings(SourceTables(spark, data_dir).landed_files)
