"""Anomaly scoring for meter faults and overcharging that rule-based checks miss."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    median,
    struct,
    when,
)

from tripmart.execution import run_concurrently
from tripmart.functions.times import trip_date
from tripmart.functions.trips import (
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
)
from tripmart.learning.effects import Grouping, fit_effects
from tripmart.learning.features import log_bucket, with_trip_features
from tripmart.learning.regression import PACE_GROUPINGS, ROUTE_GROUPINGS
from tripmart.schemas import ROUTE_KEY

# The mean absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MEAN_DEVIATION = 0.8
# Floor the spread: a tariff can be fitted almost exactly, but an error of a few percent is not an anomaly.
_MIN_SPREAD = 0.05


class MeterMetric(NamedTuple):
    """A metered column, the groupings that predict it, and the reason codes for low and high outliers."""

    column: str
    groupings: tuple[Grouping, ...]
    too_low: str
    too_high: str

    def size(self) -> Column:
        """Clamp to a positive range. Non-positive values hit the minimum and NaN the maximum, making them outliers."""
        value = col(self.column).cast("double")
        return when(value < 0.01, 0.01).when(value > 1e9, 1e9).otherwise(value)

    def expected(self) -> Column:
        return col(f"expected_{self.column}")

    def deviation(self) -> Column:
        return log(self.size() / self.expected())


_METERED_FARE_GROUPINGS = (
    Grouping(("distance_band",), prior_rows=1),
    Grouping(("tariff", "distance_band"), prior_rows=1),
    Grouping(("tariff", "distance_band", "duration_band"), prior_rows=3),
)
DISTANCE = MeterMetric(
    "trip_distance", ROUTE_GROUPINGS, "short_for_route", "long_for_route"
)
DURATION = MeterMetric("trip_duration", PACE_GROUPINGS, "too_fast", "too_slow")
FARE = MeterMetric(
    "fare_amount", _METERED_FARE_GROUPINGS, "undercharged", "overcharged"
)
METER_METRICS = (DISTANCE, DURATION, FARE)


def score_trip_anomalies(
    fact: DataFrame, locations: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return every trip with an ``anomaly_score``, the largest absolute z-score among its meter metrics.

    Three models are fitted on plausible trips: distance from route, duration from distance and hour,
    and fare from tariff, distance and duration. Scores are robust z-scores of the log residuals. At or
    above ``threshold``, ``is_anomaly`` is true and ``reason`` holds the reason code. Null metrics do
    not contribute to the score.
    """
    trips = _with_expected_values(with_trip_features(fact, locations))
    metric_scores = [
        struct(
            coalesce(F.abs(metric.deviation()) / stddev, lit(0.0)).alias("score"),
            when(metric.size() < metric.expected(), metric.too_low)
            .otherwise(metric.too_high)
            .alias("reason"),
        )
        for metric, stddev in zip(
            METER_METRICS, _baseline_deviations(trips), strict=True
        )
    ]
    is_anomaly = col("worst.score") >= threshold
    return trips.withColumn("worst", greatest(*metric_scores)).select(
        "service_type",
        "vendor_id",
        "pickup_datetime",
        *ROUTE_KEY,
        *[metric.column for metric in METER_METRICS],
        *[metric.expected() for metric in METER_METRICS],
        col("worst.score").alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        when(is_anomaly, col("worst.reason")).alias("reason"),
    )


def _is_plausible() -> Column:
    return has_plausible_distance() & has_plausible_duration() & has_plausible_fare()


def _with_expected_values(trips: DataFrame) -> DataFrame:
    trips = trips.withColumns(
        {
            "tariff": coalesce("rate_code_id", lit(-1)),
            "distance_band": log_bucket(DISTANCE.size(), per_doubling=4),
            "duration_band": log_bucket(DURATION.size(), per_doubling=3),
        }
    )
    train = trips.filter(_is_plausible())
    fit_tasks = [
        partial(fit_effects, train, log(metric.size()), metric.groupings)
        for metric in METER_METRICS
    ]
    for metric, model in zip(
        METER_METRICS, run_concurrently(trips.sparkSession, fit_tasks), strict=True
    ):
        # Duration and fare are predicted from distance, so their expected values are null when it is null.
        is_predictable = lit(metric is DISTANCE) | isnotnull(DISTANCE.column)
        output_col = f"expected_{metric.column}"
        trips = model.predict(trips, output_col).withColumn(
            output_col, when(is_predictable, exp(output_col))
        )
    return trips


def _baseline_deviations(trips: DataFrame) -> list[float]:
    """Estimate each metric's residual standard deviation. The median across days resists bad days and duplicates."""
    daily_deviations = (
        trips.filter(_is_plausible())
        .groupBy(trip_date(col("pickup_datetime")))
        .agg(
            *[
                avg(F.abs(metric.deviation())).alias(metric.column)
                for metric in METER_METRICS
            ]
        )
    )
    medians = daily_deviations.agg(
        *[median(metric.column) for metric in METER_METRICS]
    ).first()
    return [
        max((deviation or 0.0) / _NORMAL_MEAN_DEVIATION, _MIN_SPREAD)
        for deviation in medians
    ]
