"""The raw yellow and green tables, partitioned by pickup day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tripmart.execution import run_concurrently
from tripmart.functions.times import trip_date
from tripmart.models.staging import union_taxi_trips
from tripmart.operators.filters import filter_window
from tripmart.periods import Period
from tripmart.schemas import TAXI_LAYOUTS, TAXI_TYPES
from tripmart.sinks.incremental import replace_window
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Table, Warehouse


def get_or_create_raw_table(warehouse: Warehouse, taxi_type: str) -> Table:
    """Return the raw table for a taxi type, creating it with its fixed schema if it does not exist."""
    layout = TAXI_LAYOUTS[taxi_type]
    table = warehouse.table(
        f"{taxi_type}_taxi_partitioned",
        Partitioning("pickup_date", layout.pickup, "day"),
    )
    table.create(layout.schema)
    return table


def read_raw_trips(
    warehouse: Warehouse, taxi_types: Sequence[str] = TAXI_TYPES
) -> dict[str, DataFrame]:
    """Read the raw trips for each taxi type."""
    return {
        taxi_type: get_or_create_raw_table(warehouse, taxi_type).read()
        for taxi_type in taxi_types
    }


def load_period(
    warehouse: Warehouse,
    source: DataFrame,
    taxi_type: str,
    period: Period,
    reload: bool = False,
) -> None:
    """Append the trips picked up in a period, or overwrite that period if ``reload`` is set.

    Appending a period twice creates duplicates. Columns are cast to the fixed schema regardless of the
    inferred source types: the store-and-forward flag is a string and fees are doubles.
    """
    layout = TAXI_LAYOUTS[taxi_type]
    table = get_or_create_raw_table(warehouse, taxi_type)
    trips = source.select(
        *[
            col(field.name).cast(field.dataType).alias(field.name)
            for field in layout.schema
        ]
    )
    if reload:
        replace_window(table, trips, period)
    else:
        table.append(filter_window(trips, layout.pickup, period))


def load_years(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], years: Sequence[int]
) -> None:
    """Append full years of trips, with one load per taxi type and year."""

    def load_taxi_type(taxi_type: str) -> None:
        for year in years:
            load_period(warehouse, sources[taxi_type], taxi_type, Period.of_year(year))

    run_concurrently(
        warehouse.spark, [partial(load_taxi_type, taxi_type) for taxi_type in sources]
    )


def summarize_loaded_days(
    warehouse: Warehouse, taxi_types: Sequence[str] = TAXI_TYPES
) -> DataFrame:
    """Summarize the raw tables by taxi type and day for load verification."""
    pickup = col("pickup_datetime")
    return (
        union_taxi_trips(read_raw_trips(warehouse, taxi_types))
        .groupBy(
            col("service_type").alias("taxi_type"),
            trip_date(pickup).alias("pickup_date"),
        )
        .agg(
            count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_amount"),
            count_if(col("store_and_fwd_flag") == "Y").alias("forwarded_trips"),
            F.min(pickup).alias("first_pickup"),
            F.max(pickup).alias("last_pickup"),
        )
    )
