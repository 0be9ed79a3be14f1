"""Near-duplicate detection and approximate distinct counts for trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    sequence,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tripmart.functions.identity import row_hash
from tripmart.functions.numbers import is_finite
from tripmart.functions.times import month_start, time_slot
from tripmart.operators.filters import filter_not_null
from tripmart.schemas import ROUTE_KEY, TRIP_KEY

TOLERANCES_PER_SLOT = 60
# Theta sketches with 2**14 entries are exact up to that many keys, with a 0.8% standard error beyond.
SKETCH_BITS = 14


def near_duplicate_trips(trips: DataFrame, tolerance_seconds: int = 10) -> DataFrame:
    """Return pairs of pickup times within ``tolerance_seconds`` for otherwise matching trips, with row counts.

    Exact duplicates are aggregated first. Distinct times are then compared in short buckets, each overlapping
    the next by ``tolerance_seconds``, so cost scales with the number of pairs found rather than group size.
    """
    match_cols = ("service_type", "vendor_id", *ROUTE_KEY, "total_amount")
    pickup = col("pickup_datetime")
    tolerance = f"INTERVAL {tolerance_seconds:d} SECONDS"
    pickup_bucket = time_slot(pickup, tolerance_seconds * TOLERANCES_PER_SLOT)
    earliest_bucket = time_slot(
        pickup - expr(tolerance), tolerance_seconds * TOLERANCES_PER_SLOT
    )
    following_pickups = expr(
        f"""collect_list(struct(pickup_datetime AS later_pickup, count AS later_rows)) OVER (
            PARTITION BY slot, {", ".join(match_cols)} ORDER BY pickup_datetime
            RANGE BETWEEN CURRENT ROW AND {tolerance} FOLLOWING)"""
    )
    return (
        filter_not_null(trips, *TRIP_KEY)
        .filter(is_finite(col("total_amount")))
        .groupBy(*match_cols, "pickup_datetime")
        .count()
        .withColumn("slot", explode(sequence(earliest_bucket, pickup_bucket)))
        .withColumn("following", following_pickups)
        .filter((col("slot") == pickup_bucket) & (size("following") > 1))
        .select(
            *match_cols,
            pickup.alias("earlier_pickup"),
            col("count").alias("earlier_rows"),
            inline("following"),
        )
        .filter("later_pickup > earlier_pickup")
        .select(
            *match_cols, "earlier_pickup", "later_pickup", "earlier_rows", "later_rows"
        )
    )


def estimate_distinct_trips(clean_trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips per taxi type and month. Only sketches are shuffled."""
    sketch = theta_sketch_agg(row_hash(TRIP_KEY), SKETCH_BITS)
    return clean_trips.groupBy(
        "taxi_type", month_start(col("pickup_datetime")).alias("pickup_month")
    ).agg(
        count("*").alias("row_count"),
        theta_sketch_estimate(sketch).alias("approx_trips"),
    )
