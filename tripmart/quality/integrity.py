"""Integrity checks for payment codes, candidate keys and location references."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tripmart.operators.filters import all_not_null
from tripmart.quality.suites import PAYMENT_CODE_CHECK
from tripmart.schemas import COMPOSITE_KEY, TRIP_KEY

CANDIDATE_KEYS = {
    "pickup_only": ("pickup_datetime",),
    "staging": TRIP_KEY,
    "composite": COMPOSITE_KEY,
}


def find_invalid_payment_codes(trips: DataFrame) -> DataFrame:
    """Count rows with an invalid payment code, by service and code."""
    invalid_trips = trips.filter(PAYMENT_CODE_CHECK.violated())
    return invalid_trips.groupBy("service_type", "payment_type").agg(
        count("*").alias("violations")
    )


def check_candidate_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]], within: str
) -> DataFrame:
    """Check candidate keys for nulls and duplicates in a single scan, grouped by the ``within`` column."""
    key_columns = list(dict.fromkeys(name for key in keys.values() for name in key))
    key_structs = []
    for key_name, key in keys.items():
        # Collapse keys containing a null into one all-null key, so they are aggregated before the shuffle.
        is_complete = all_not_null(*key)
        values = [
            when(is_complete if name in key else lit(False), col(name)).alias(name)
            for name in key_columns
        ]
        key_structs.append(
            struct(
                lit(key_name).alias("key_name"), is_complete.alias("filled"), *values
            )
        )

    is_complete, row_count = col("filled"), col("count")
    return (
        df.select(within, inline(array(*key_structs)))
        .groupBy(within, "key_name", "filled", *key_columns)
        .count()
        .groupBy(within, "key_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(when(is_complete, 0).otherwise(row_count)).alias("null_rows"),
            count_if(is_complete & (row_count > 1)).alias("repeated_keys"),
            F.sum(when(is_complete, row_count - 1).otherwise(0)).alias("surplus_rows"),
        )
        .withColumn("passed", expr("null_rows = 0 AND repeated_keys = 0"))
    )


def find_unresolved_locations(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Count null or unknown pickup and dropoff location ids per service, aggregating before the lookup join."""
    trip_locations = trips.selectExpr(
        "service_type", "pu_location_id AS pickup", "do_location_id AS dropoff"
    )
    location_counts = (
        trip_locations.unpivot(
            "service_type", ["pickup", "dropoff"], "trip_end", "location_id"
        )
        .groupBy("service_type", "trip_end", "location_id")
        .agg(count("*").alias("trip_count"))
    )
    return location_counts.join(locations, "location_id", "anti").select(
        *location_counts.columns
    )
