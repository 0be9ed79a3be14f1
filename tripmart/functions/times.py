"""Date and timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert TIMESTAMP_NTZ values to the session time
zone, where times in a daylight saving gap do not exist. Dates and intervals avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    expr,
    lit,
    sequence,
    trunc,
    weekday,
)

from tripmart.periods import DateLike, Period, parse_moment

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: DateLike) -> Column:
    """A time literal without a zone. A date means its midnight."""
    return expr(f"TIMESTAMP_NTZ '{parse_moment(value).isoformat()}'")


def in_period(timestamp: Column, period: Period) -> Column:
    """Check whether a timestamp or date falls within the half-open period."""
    return (timestamp >= timestamp_ntz_lit(period.start)) & (
        timestamp < timestamp_ntz_lit(period.end)
    )


def trip_date(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(trip_date(timestamp), "month")


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(trip_date(timestamp)) + 1


def time_slot(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from year 1."""
    return call_function(
        "div",
        (timestamp - timestamp_ntz_lit(datetime.min)).cast("bigint"),
        lit(bucket_seconds),
    )


def calendar_days(period: Period) -> Column:
    """Return an array of dates from the period's start date (inclusive) to its end date (exclusive)."""
    return sequence(lit(period.start.date()), date_sub(lit(period.end.date()), 1))
