"""Rename, cast and align columns to handle schema drift between batches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.names import quoted, snake_case_name
from tripmart.functions.parsing import try_parse_sql
from tripmart.schemas import BIGINT, DOUBLE, STRING


class ColumnCollisionError(ValueError):
    """Raised when multiple columns of a source normalize to the same name."""


def normalize_names(names: Sequence[str]) -> list[str]:
    """Convert names to snake case, raising ``ColumnCollisionError`` if any collide."""
    normalized = [snake_case_name(name) for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise ColumnCollisionError(
            f"Several of the columns {list(names)} would be named {duplicates}"
        )
    return normalized


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case."""
    return df.toDF(*normalize_names(df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the given columns. In ANSI mode, an invalid or out-of-range value raises an error."""
    return df.withColumns(
        {name: col(quoted(name)).cast(data_type) for name, data_type in types.items()}
    )


def column_sql(df: DataFrame, name: str, data_type: DataType) -> str:
    """Build SQL to convert a column to ``data_type``. Strings are parsed and a missing column becomes null."""
    if name not in df.columns:
        return f"CAST(NULL AS {data_type.simpleString()})"
    if df.schema[name].dataType == STRING:
        return try_parse_sql(quoted(name), data_type)
    return f"CAST({quoted(name)} AS {data_type.simpleString()})"


def select_typed_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Select and cast the given columns in order. Missing columns and unparseable strings become null."""
    return df.selectExpr(
        *[
            f"{column_sql(df, name, dtype)} AS {quoted(name)}"
            for name, dtype in types.items()
        ]
    )


def stringify_timestamps(df: DataFrame) -> DataFrame:
    """Cast timestamp columns, detected by type or name, to strings for loaders without timestamp support.

    The format is ``yyyy-MM-dd HH:mm:ss``, followed by any fractional seconds without trailing zeros.
    """
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampType | TimestampNTZType)
        or "datetime" in field.name.lower()
        or field.name.lower().endswith("_at")
    ]
    return cast_columns(df, dict.fromkeys(timestamp_columns, "string"))


def union_all(batches: Iterable[DataFrame]) -> DataFrame:
    """Union one or more batches with the same columns by name. Duplicates are kept."""
    return reduce(DataFrame.unionByName, batches)


def union_with_schema_evolution(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with null.

    A column whose type differs between batches is widened to bigint or double, falling back to string.
    """
    types_by_column: dict[str, set[DataType]] = {}
    for batch in batches:
        for field in batch.schema:
            if field.dataType != NullType():
                types_by_column.setdefault(field.name, set()).add(field.dataType)
    widened_types = {
        name: _common_type(types)
        for name, types in types_by_column.items()
        if len(types) > 1
    }
    aligned = [
        cast_columns(
            batch,
            {
                name: widened_types[name]
                for name in batch.columns
                if name in widened_types
            },
        )
        for batch in batches
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


def _common_type(types: set[DataType]) -> DataType:
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return BIGINT
    return (
        DOUBLE
        if all(isinstance(data_type, NumericType) for data_type in types)
        else STRING
    )


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive ``select`` expressions so they are evaluated once per row, regardless of later filters.

    Predicate pushdown inlines projected expressions into the filter, so a timestamp would be parsed
    again for every comparison. Spark cannot push a filter below the generator that produces its
    columns.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
