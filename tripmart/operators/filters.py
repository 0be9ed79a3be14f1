"""Row filters. Each is a simple predicate that Spark pushes down to the scan."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tripmart.functions.times import in_period, timestamp_ntz_lit
from tripmart.periods import DateLike, Period


def all_not_null(*columns: str) -> Column:
    """Build a predicate that all given columns are non-null. Unlike in ``dropna``, NaN is not treated as null."""
    return reduce(and_, map(isnotnull, columns))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null."""
    return rows.filter(all_not_null(*columns))


def filter_equals(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. Nulls never match."""
    return rows.filter(col(column) == value)


def filter_between(
    rows: DataFrame, column: str, first: DateLike, last: DateLike
) -> DataFrame:
    """Keep rows in an inclusive time range. A date bound means the start of that day, not the whole day."""
    return rows.filter(
        col(column).between(timestamp_ntz_lit(first), timestamp_ntz_lit(last))
    )


def filter_window(rows: DataFrame, column: str, period: Period) -> DataFrame:
    """Keep rows in a half-open time range, so that adjacent windows never overlap."""
    return rows.filter(in_period(col(column), period))
