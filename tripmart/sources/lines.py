"""Parse comma-separated lines, mapping fields to columns using each file's header.

Monthly files omit, add, reorder and recapitalise columns, which Spark's CSV reader would map by
position. To handle this schema drift, the module works with two DataFrames:

* ``files_df``, one row per file, with ``file_id``, ``taxi_type`` and ``header_line``;
* ``lines_df``, one row per line after the header, with ``file_id`` and ``line_text``.

A header is resolved to field positions once per file, and all files are parsed in one pass that
never groups lines by file. Fields are not quoted, an empty field is null, and blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    octet_length,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructType

from tripmart.functions.names import quoted, snake_case
from tripmart.functions.parsing import try_parse_sql
from tripmart.operators.columns import pushdown_barrier, normalize_names
from tripmart.operators.joins import broadcast_if_small

WRONG_FIELD_COUNT = "field_count"
UNREADABLE_VALUE = "bad_value"

# Spark's codegen emits one JVM method per step. A single method for all columns of a line would be too
# large to JIT-compile, and would run several times slower.
COLUMNS_PER_STEP = 6


def split_fields(line_col: str) -> Column:
    """Split a line or header into an array of fields."""
    return split(line_col, ",")


def field_count(line_col: str) -> Column:
    """Count the fields in a line or header without splitting it."""
    return octet_length(line_col) - octet_length(replace(line_col, lit(","))) + 1


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines_df.filter(trim("line_text") != "")


def audit_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each file's ``row_count`` and ``sound``, which is true if every line has as many fields as the header."""
    line_stats_df = (
        drop_blank_lines(lines_df)
        .select("file_id", field_count("line_text").alias("width"))
        .groupBy("file_id")
        .agg(
            count("*").alias("lines"),
            F.min("width").alias("narrowest"),
            F.max("width").alias("widest"),
        )
    )
    expected_count = field_count("header_line")
    is_valid = isnull("lines") | (
        (col("narrowest") == expected_count) & (col("widest") == expected_count)
    )
    return files_df.join(line_stats_df, "file_id", "left").select(
        *files_df.columns,
        coalesce("lines", lit(0)).alias("row_count"),
        is_valid.alias("sound"),
    )


def parse_lines(
    files_df: DataFrame,
    lines_df: DataFrame,
    schemas: Mapping[str, StructType],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse each line using the schema of its file's taxi type, matching header names case-insensitively.

    The result has the columns of ``lines_df``, the ``carry`` columns of ``files_df``, the columns of all
    schemas, and validation columns. ``reason`` and ``line_text`` are set only for invalid lines. ``bad_column``
    is the header name of the leftmost unparseable value, if any. ``lines_df`` may be a streaming DataFrame.
    """
    column_types = {
        field.name: field.dataType for schema in schemas.values() for field in schema
    }
    # A column found only in another taxi type's schema is treated as an extra column, so its header name is nulled out.
    expected_names = coalesce(
        *[
            when(col("taxi_type") == taxi_type, _names(schema.names))
            for taxi_type, schema in schemas.items()
        ]
    )
    header_names = split(lower("header_line"), ",")
    matched_names = transform(
        header_names, lambda name: when(array_contains(expected_names, name), name)
    )
    headers_df = files_df.filter(col("taxi_type").isin(*schemas)).withColumn(
        "_header", split_fields("header_line")
    )
    field_count_matches = "size(_fields) = size(_header)"
    reason = f"CASE WHEN NOT {field_count_matches} THEN '{WRONG_FIELD_COUNT}' WHEN _unreadable >= 0 THEN '{UNREADABLE_VALUE}' END"
    return _parse_fields(
        headers_df, lines_df, matched_names, column_types, [*carry, "_header"]
    ).selectExpr(
        *[name for name in lines_df.columns if name != "line_text"],
        *carry,
        *_value_columns(column_types),
        f"{reason} AS reason",
        f"IF({field_count_matches}, get(_header, _unreadable), NULL) AS bad_column",
        f"IF({reason} IS NULL, NULL, line_text) AS line_text",
    )


def select_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines from ``parse_lines`` as typed rows."""
    return parsed_df.filter("reason IS NULL").drop("line_text", "reason", "bad_column")


def select_rejected(parsed_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the invalid lines from ``parse_lines``, with their rejection reason and original text."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *id_columns, "reason", "bad_column", "line_text"
    )


def header_columns(headers: Iterable[str]) -> list[str]:
    """Return the distinct snake_case column names across all header lines."""
    return list(
        dict.fromkeys(
            name
            for header in sorted(set(headers))
            for name in normalize_names(header.split(","))
        )
    )


def split_lines(
    files_df: DataFrame,
    lines_df: DataFrame,
    column_types: Mapping[str, DataType],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split the lines of valid files into ``file_id`` and typed columns, matched by snake_case header name.

    Unlike ``parse_lines``, this rejects no lines: unparseable values become null. Lines may have a ``fields``
    array instead of ``line_text``. The columns in ``keep`` are passed through from either input.
    """
    header_names = transform(split_fields("header_line"), snake_case)
    carry = [name for name in keep if name in files_df.columns]
    return _parse_fields(
        files_df, lines_df, header_names, column_types, carry
    ).selectExpr("file_id", *keep, *_value_columns(column_types))


def _parse_fields(
    files_df: DataFrame,
    lines_df: DataFrame,
    header_names: Column,
    column_types: Mapping[str, DataType],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse non-blank lines into typed values, with the position of the first unparseable field in ``_unreadable``."""
    positions = transform(
        _names(column_types),
        lambda name: array_position("_names", name).cast("int") - 1,
    )
    positions_df = files_df.withColumn("_names", header_names).select(
        "file_id", *carry, positions.alias("_positions")
    )
    already_split = "fields" in lines_df.columns
    records_df, fields = (
        (lines_df, col("fields"))
        if already_split
        else (drop_blank_lines(lines_df), split_fields("line_text"))
    )
    initial_columns = {"_fields": fields, "_unreadable": lit(None).cast("int")}
    parsed_df = records_df.join(broadcast_if_small(positions_df), "file_id").select(
        "*", pushdown_barrier(initial_columns)
    )

    indexed_types = list(enumerate(column_types.values()))
    for start in range(0, len(indexed_types), COLUMNS_PER_STEP):
        parsed_df = _parse_column_batch(
            parsed_df, indexed_types[start : start + COLUMNS_PER_STEP]
        )
    return parsed_df


def _parse_column_batch(
    df: DataFrame, indexed_types: Sequence[tuple[int, DataType]]
) -> DataFrame:
    """Parse a batch of columns, updating ``_unreadable`` to the lowest field position that has failed to parse."""
    text_exprs = []
    value_exprs = []
    value_cols = []
    failure_exprs = []
    for index, data_type in indexed_types:
        position = f"get(_positions, {index})"
        text_col = f"_text_{index}"
        value_col = f"_value_{index}"
        text_exprs.append(f"nullif(get(_fields, {position}), '') AS {text_col}")
        value_exprs.append(f"{try_parse_sql(text_col, data_type)} AS {value_col}")
        value_cols.append(value_col)
        failure_exprs.append(
            f"IF({value_col} IS NULL AND {text_col} IS NOT NULL, {position}, NULL)"
        )
    result_struct = f"struct({', '.join(value_cols)}, least(_unreadable, {', '.join(failure_exprs)}) AS _unreadable)"
    # As in ``pushdown_barrier``, the generator stops downstream filters from parsing the fields again.
    passthrough_cols = [name for name in df.columns if name != "_unreadable"]
    return (
        df.selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr(*passthrough_cols, f"inline(array({result_struct}))")
    )


def _value_columns(names: Iterable[str]) -> list[str]:
    return [f"_value_{index} AS {quoted(name)}" for index, name in enumerate(names)]


def _names(names: Iterable[str]) -> Column:
    return split(lit(",".join(names).lower()), ",")
