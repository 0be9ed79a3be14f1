"""Route and duration statistics computed from compact, mergeable sketches and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tripmart.execution import materialize
from tripmart.functions.times import trip_date
from tripmart.functions.trips import trip_duration
from tripmart.operators.columns import pushdown_barrier
from tripmart.operators.filters import filter_not_null
from tripmart.schemas import ROUTE_KEY

# A sketch of 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
ROUTE_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of routes per service and day."""
    return (
        filter_not_null(trips, "pickup_datetime", *ROUTE_KEY)
        .groupBy(trip_date(col("pickup_datetime")).alias("pickup_date"), "service_type")
        .agg(
            count("*").alias("trip_count"),
            hll_sketch_agg(xxhash64(*ROUTE_KEY), ROUTE_SKETCH_BITS).alias("routes"),
        )
    )


def distinct_routes_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into trip counts and distinct route estimates per service at day, month and year grain."""
    stack_args = "'day', pickup_date, 'month', trunc(pickup_date, 'month'), 'year', trunc(pickup_date, 'year')"
    return (
        sketches.selectExpr("*", f"stack(3, {stack_args}) AS (grain, period_start)")
        .groupBy("service_type", "grain", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
        )
    )


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive trip durations per service and pickup zone."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    projection = pushdown_barrier(
        {"pu_location_id": col("pu_location_id"), "seconds": trip_duration()}
    )
    return (
        trips.select("service_type", projection)
        .filter("pu_location_id IS NOT NULL AND seconds > 0")
        .groupBy("pu_location_id", "service_type")
        .agg(count("*").alias("trip_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "service_type",
            "pu_location_id",
            "trip_count",
            *[
                f"quantiles[{index}] AS p{percent}_seconds"
                for index, percent in enumerate(percents)
            ],
        )
    )


def frequent_routes(trips: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of trips, with per-route and total trip counts.

    The counts are exact. Route cardinality is low enough that partial aggregation is cheaper than a
    frequent-items sketch, whose final merge would run in a single task.
    """
    route_counts = materialize(
        filter_not_null(trips, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("approx_trips"))
    )
    counts_with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("approx_trips")).scalar()
    )
    return counts_with_total.filter(col("approx_trips") * one_in >= col("total_trips"))
