"""Clean and deduplicate the append-only raw table into one typed row per trip."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tripmart.functions.numbers import nearest_int_sql
from tripmart.functions.parsing import try_parse_sql
from tripmart.operators.columns import column_sql, pushdown_barrier
from tripmart.operators.dedup import keep_latest
from tripmart.operators.filters import filter_not_null, filter_window
from tripmart.periods import Period
from tripmart.schemas import (
    DOUBLE,
    INT,
    TAXI_LAYOUTS,
    STRING,
    TIMESTAMP_NTZ,
    TRIP_KEY,
    schema_of,
)

# The processing window for a full refresh.
HISTORY_START = "2019-01-01"
HISTORY_END = "2025-11-30"
FULL_HISTORY = Period.of(HISTORY_START, HISTORY_END)

CLEAN_TRIPS_SCHEMA = schema_of(
    vendor_id=INT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecode_id=INT,
    store_and_fwd_flag=STRING,
    pu_location_id=INT,
    do_location_id=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    extracted_at=TIMESTAMP_NTZ,
    _source_url=STRING,
    taxi_type=STRING,
)

# SQL expression for the pickup timestamp of a raw table row.
INGESTED_PICKUP_SQL = f"coalesce({', '.join(try_parse_sql(layout.pickup, TIMESTAMP_NTZ) for layout in TAXI_LAYOUTS.values())})"

_TRIP_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
# Timestamp column prefixes in coalesce order: yellow, green, then unprefixed.
_TIME_PREFIXES = ("tpep_", "lpep_", "")


def typed_column(raw_df: DataFrame, name: str) -> Column:
    """Build one ``CLEAN_TRIPS_SCHEMA`` column from the matching raw columns, regardless of their types."""
    return F.expr(_typed_sql(raw_df, name))


def clean_trips(raw_df: DataFrame, window: Period | None = None) -> DataFrame:
    """Return typed rows with a parseable pickup time, within ``window`` if given. Duplicates are kept."""
    prefiltered_df = (
        raw_df if window is None else raw_df.filter(_pickup_prefilter(raw_df, window))
    )
    parsed_df = prefiltered_df.select(
        "*", pushdown_barrier({"_pickup": typed_column(raw_df, "pickup_datetime")})
    )
    valid_df = (
        filter_not_null(parsed_df, "_pickup")
        if window is None
        else filter_window(parsed_df, "_pickup", window)
    )
    column_exprs = {
        name: _typed_sql(raw_df, name) for name in CLEAN_TRIPS_SCHEMA.names
    } | {"pickup_datetime": "_pickup"}
    return valid_df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )


def stage_trips(raw_df: DataFrame, window: Period) -> DataFrame:
    """Return the latest record for each trip that starts in ``window``. Negative amounts are kept."""
    return keep_latest(clean_trips(raw_df, window), TRIP_KEY, "extracted_at")


def _typed_sql(raw_df: DataFrame, name: str) -> str:
    data_type = CLEAN_TRIPS_SCHEMA[name].dataType
    if name in _TRIP_TIME_COLUMNS:
        return f"coalesce({', '.join(column_sql(raw_df, prefix + name, TIMESTAMP_NTZ) for prefix in _TIME_PREFIXES)})"
    if data_type == INT:
        return nearest_int_sql(column_sql(raw_df, name, DOUBLE))
    return column_sql(raw_df, name, data_type)


def _pickup_prefilter(raw_df: DataFrame, window: Period) -> Column:
    """Build a predicate on the raw pickup strings that never excludes a row in ``window``.

    A parseable timestamp starts with its date, unless it is padded. This avoids parsing rows from other
    days and, unlike a predicate on the parsed timestamp, lets the Parquet scan skip row groups.
    """
    pickup_columns = [
        name
        for prefix in _TIME_PREFIXES
        if (name := f"{prefix}pickup_datetime") in raw_df.columns
    ]
    if not pickup_columns or any(
        raw_df.schema[name].dataType != STRING for name in pickup_columns
    ):
        return lit(True)
    day_window = window.widened("day")
    start = day_window.start.date().isoformat()
    end = day_window.end.date().isoformat()
    return reduce(
        or_,
        [
            (col >= start) & (col < end) | col.startswith(" ")
            for col in map(F.col, pickup_columns)
        ],
    )
