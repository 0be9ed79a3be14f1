"""Read plain and gzipped monthly CSV files in two passes: inspect each file, then read its records.

Spark's CSV reader skips every whitespace-only line along with the header, but here a line is blank only
if it contains nothing but spaces. Unquoted files are therefore read as text. All lines matching the
header are dropped, and the repeated headers counted during inspection are then added back.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    greatest,
    lit,
    octet_length,
    replace,
    size,
    xxhash64,
)

from tripmart.execution import create_local_df, materialize
from tripmart.filesystem import FileSystem
from tripmart.operators.columns import union_all
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.sampling import repeat_rows
from tripmart.schemas import BIGINT, TAXI_SCHEMAS, STRING, schema_of
from tripmart.sinks.warehouse import Table
from tripmart.sources.damage import read_undamaged
from tripmart.sources.lines import (
    select_accepted,
    field_count,
    split_fields,
    drop_blank_lines,
    select_rejected,
    parse_lines,
)
from tripmart.sources.monthly import (
    LISTING_COLUMNS,
    MonthlyFile,
    collect_listed_files,
    scan_files,
    with_file_ids,
)

log = logging.getLogger(__name__)

# Double-quoted fields may contain commas and line breaks. Embedded quotes are escaped by doubling.
_QUOTED_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": "false",
    "columnNameOfCorruptRecord": "misshapen",
}


class CsvFile(NamedTuple):
    """The result of inspecting a CSV file. ``edition`` is an order-independent digest of its records."""

    file: MonthlyFile
    header_line: str
    quoted: bool
    repeated_headers: int
    sound: bool
    edition: str


def inspect_csv(
    spark: SparkSession, files: Sequence[MonthlyFile], quoted: bool = False
) -> tuple[list[CsvFile], dict[MonthlyFile, str]]:
    """Return inspection results for the fully readable files, and a failure reason for each of the others.

    ``sound`` is true if every record has as many fields as the header and, if ``quoted``, all quotes are closed.
    """
    csv_files, errors = read_undamaged(spark, files, partial(_inspect, spark, quoted))
    headerless_files = set(files) - {info.file for info in csv_files} - set(errors)
    return sorted(csv_files), errors | dict.fromkeys(
        headerless_files, "The file has no header"
    )


def find_readable_csv_files(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[CsvFile]:
    """Return the readable files from ``inspect_csv``, logging a warning for each unreadable one."""
    csv_files, errors = inspect_csv(spark, files)
    for file, reason in errors.items():
        log.warning("Leaving out %s: %s", file.source_url, reason)
    return csv_files


def list_headers(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Return the file listing with a ``header_line`` column."""
    rows = [(*info.file, info.header_line) for info in csv_files]
    return create_local_df(
        spark, rows, schema_of(**LISTING_COLUMNS, header_line=STRING)
    )


def read_records(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Read the data rows as ``file_id`` and ``line_text``, or ``file_id`` and ``fields`` for quoted files.

    A gzipped or quoted part file is read by a single task, so its records are rebalanced before parsing.
    """
    headers = {info.file: info.header_line for info in csv_files}
    if any(info.quoted for info in csv_files):
        return drop_header_rows(
            _scan_quoted(spark, headers).drop("part").hint("rebalance"), csv_files
        )
    gzip_files = [file for file in headers if file.file_format == "csv.gz"]
    plain_df = _scan_lines(
        spark, [file for file in headers if file not in gzip_files]
    ).drop("part")
    return drop_header_rows(
        plain_df.union(_scan_lines(spark, gzip_files).drop("part").hint("rebalance")),
        csv_files,
    )


def drop_header_rows(records_df: DataFrame, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Drop the leading header row of each part file. ``records_df`` must contain complete files."""
    spark = records_df.sparkSession
    schema = schema_of(file_id=BIGINT, header_line=STRING, copies=BIGINT)
    headers_df = create_local_df(
        spark,
        [
            (info.file.file_id, info.header_line, info.repeated_headers)
            for info in csv_files
        ],
        schema,
    )
    record, header = _record_and_header(records_df)
    data_df = (
        records_df.join(broadcast_if_small(headers_df), "file_id")
        .filter(record != header)
        .select("file_id", record)
    )
    if any(info.repeated_headers for info in csv_files):
        return data_df.union(
            repeat_rows(headers_df, "copies").select("file_id", header)
        )
    return data_df


def scan_csv_typed(
    listing_df: DataFrame, taxi_type: str, quarantine: Table
) -> DataFrame:
    """Read a taxi type's plain and gzipped CSV files into its fixed schema, regardless of column order.

    Unparseable values are never coerced to null: their lines are excluded and written to ``quarantine``.
    A file that cannot be decompressed raises an error.
    """
    spark = listing_df.sparkSession
    files = collect_listed_files(
        listing_df.filter(
            (col("taxi_type") == taxi_type) & (col("file_format") != "parquet")
        )
    )
    csv_files = _inspect(spark, False, files)
    schemas = {taxi_type: TAXI_SCHEMAS[taxi_type]}
    parsed_df = materialize(
        parse_lines(
            list_headers(spark, csv_files), read_records(spark, csv_files), schemas
        )
    )
    quarantine.replace(select_rejected(parsed_df, "file_id"))
    return select_accepted(parsed_df)


def _inspect(
    spark: SparkSession, quoted: bool, files: Sequence[MonthlyFile]
) -> list[CsvFile]:
    fs, headers = FileSystem(spark), {}
    for file in files:
        if line := next(filter(None, map(fs.first_line, fs.parts(file.path))), None):
            headers[file] = ",".join(next(csv.reader([line]))) if quoted else line
    if not headers:
        return []

    records_df = (
        _scan_quoted(spark, headers) if quoted else _scan_lines(spark, list(headers))
    )
    header_rows = [
        (file.file_id, line, line.count(",") + 1) for file, line in headers.items()
    ]
    headers_df = create_local_df(
        spark, header_rows, schema_of(file_id=BIGINT, header_line=STRING, width=BIGINT)
    )
    record, header = _record_and_header(records_df)
    field_count_matches = (size(record) if quoted else field_count("line_text")) == col(
        "width"
    )
    grouped_by_part = records_df.join(
        broadcast_if_small(headers_df), "file_id"
    ).groupBy("file_id", "part")
    part_stats_df = grouped_by_part.agg(
        greatest(count_if(record == header) - 1, lit(0)).alias("repeats"),
        bool_and(field_count_matches).alias("sound"),
        F.sum(xxhash64(record).cast("decimal(19)")).alias("digest"),
    )
    file_stats = (
        part_stats_df.groupBy("file_id")
        .agg(F.sum("repeats"), bool_and("sound"), F.sum("digest"))
        .collect()
    )
    files_by_id = {file.file_id: (file, line) for file, line in headers.items()}
    unclosed_quote_ids = (
        _find_files_with_unclosed_quotes(spark, list(headers)) if quoted else ()
    )
    return [
        CsvFile(
            *files_by_id[file_id],
            quoted,
            repeats,
            is_valid and file_id not in unclosed_quote_ids,
            _format_digest(digest),
        )
        for file_id, repeats, is_valid, digest in file_stats
    ]


def _format_digest(digest: int) -> str:
    return f"{int(digest) % 2**64:016x}"


def _record_and_header(records_df: DataFrame) -> tuple[Column, Column]:
    """Return the record column, and ``header_line`` in the same representation (string or array)."""
    if "fields" in records_df.columns:
        return col("fields"), split_fields("header_line")
    return col("line_text"), col("header_line")


def _scan_lines(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    if not files:
        return create_local_df(
            spark, [], schema_of(file_id=BIGINT, part=STRING, line_text=STRING)
        )
    raw_df = scan_files(spark, files, "text", schema="line_text string")
    return drop_blank_lines(with_file_ids(raw_df, files)).select(
        "file_id", "part", "line_text"
    )


def _scan_quoted(spark: SparkSession, headers: Mapping[MonthlyFile, str]) -> DataFrame:
    """Read quoted files with one scan per header field count. Records with the wrong count get empty ``fields``."""
    files_by_field_count: dict[int, list[MonthlyFile]] = {}
    for file, header in headers.items():
        files_by_field_count.setdefault(header.count(",") + 1, []).append(file)
    dfs = []
    for num_fields, files in files_by_field_count.items():
        names = [f"field_{index}" for index in range(num_fields)]
        schema = schema_of(**dict.fromkeys([*names, "misshapen"], STRING))
        raw_df = with_file_ids(
            scan_files(spark, files, "csv", schema=schema, **_QUOTED_OPTIONS), files
        )
        values_sql = ", ".join(f"coalesce({name}, '')" for name in names)
        non_blank_df = raw_df.filter(
            r"misshapen IS NULL OR misshapen RLIKE r'[^ \r\n]'"
        )
        dfs.append(
            non_blank_df.selectExpr(
                "file_id",
                "part",
                f"IF(misshapen IS NULL, array({values_sql}), array()) AS fields",
            )
        )
    return union_all(dfs)


def _find_files_with_unclosed_quotes(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> set[int]:
    """Return the IDs of files with an odd number of quotes in any part. Spark would silently close the last quote."""
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    counts_df = (
        _scan_lines(spark, files)
        .groupBy("file_id", "part")
        .agg(F.sum(quote_count).alias("quotes"))
    )
    return {
        row.file_id
        for row in counts_df.filter("quotes % 2 = 1")
        .select("file_id")
        .distinct()
        .collect()
    }
