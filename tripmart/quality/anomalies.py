"""Anomaly detection for daily trip volumes and fares."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, greatest, lag, lit, when

from tripmart.execution import materialize
from tripmart.functions.numbers import to_money
from tripmart.functions.times import calendar_days, trip_date
from tripmart.operators.filters import filter_window
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ranks import order_statistics
from tripmart.periods import Period
from tripmart.schemas import ROUTE_KEY, TAXI_TYPES


def daily_volume_anomalies(
    trips: DataFrame,
    period: Period,
    services: Sequence[str] = TAXI_TYPES,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Compare each service's trip count on every calendar day with the same-weekday average of prior weeks."""
    group_keys = ["service_type", "pickup_date"]
    date_spine = (
        trips.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(services))).alias("service_type"))
        .select(
            "service_type",
            explode(calendar_days(period)).alias("pickup_date"),
            lit(0).alias("trips"),
        )
    )
    pickups = filter_window(trips, "pickup_datetime", period)
    daily_counts = (
        date_spine.union(
            pickups.select("service_type", trip_date(col("pickup_datetime")), lit(1))
        )
        .groupBy(*group_keys)
        .agg(F.sum("trips").alias("trip_count"))
    )

    window_spec = Window.partitionBy("service_type").orderBy("pickup_date")
    count = col("trip_count")
    baseline = col("baseline")
    lookback_total = reduce(
        add,
        [
            lag(count, 7 * week).over(window_spec)
            for week in range(1, lookback_weeks + 1)
        ],
    )
    status = (
        when(count == 0, "missing")
        .when(count < baseline / 2, "low")
        .when(count > baseline * 2, "high")
        .otherwise("normal")
    )
    return daily_counts.withColumn(
        "baseline", lookback_total / lookback_weeks
    ).withColumn("status", status)


def route_fare_outliers(fact_trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return trips whose fare is more than 1.5 interquartile ranges (IQR) below their route's Q1 or above its Q3.

    Rounding to the money type preserves order, so quartiles are computed on unrounded fares and only
    fares outside [Q1, Q3] are converted for the exact comparison.
    """
    fare, q1, q3, group_size = map(col, ("fare_amount", "q1", "q3", "group_rows"))
    paid_trips = fact_trips.filter(fare.between(0.01, 1e9) | (to_money(fare) > 0))
    quartile_ranks = {"q1": ceil(group_size / 4), "q3": ceil(group_size * 3 / 4)}
    quartiles = order_statistics(
        paid_trips, ROUTE_KEY, "fare_amount", quartile_ranks
    ).filter(group_size >= min_trips)
    return (
        paid_trips.join(broadcast_if_small(materialize(quartiles)), list(ROUTE_KEY))
        .filter(~fare.between(q1, q3))
        .select("service_type", "pickup_datetime", *ROUTE_KEY, fare, q1, q3)
        .withColumns(
            {name: to_money(col(name)) for name in ("fare_amount", "q1", "q3")}
        )
        .filter(
            coalesce(
                _outside_iqr_fences("decimal(30,9)"), _outside_iqr_fences("double")
            )
        )
    )


def _outside_iqr_fences(numeric_type: str) -> Column:
    """Return whether the fare is outside the IQR fences, or null if the amounts do not fit ``numeric_type``.

    The type must leave enough precision for the intermediate arithmetic.
    """
    fare, q1, q3 = (
        col(name).try_cast(numeric_type) for name in ("fare_amount", "q1", "q3")
    )
    return greatest(q1 - fare, fare - q3) * 2 > (q3 - q1) * 3
