"""Regression models for trip duration and fare.

Both targets are log-transformed: traffic and tariff effects are multiplicative, outliers have little
influence, and predictions are always positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, log

from tripmart.functions.trips import (
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
)
from tripmart.learning.effects import Grouping, fit_effects
from tripmart.learning.features import log_bucket, split_train_test, with_trip_features
from tripmart.periods import DateLike
from tripmart.schemas import ROUTE_KEY

PACE_GROUPINGS = (
    Grouping(("distance_band",), prior_rows=1),
    Grouping(("traffic_hour",), prior_rows=3),
    Grouping(("pickup_area", "dropoff_area"), prior_rows=5),
)
ROUTE_GROUPINGS = (
    Grouping(("pickup_area", "dropoff_area", "same_zone"), prior_rows=1),
    Grouping(("pu_location_id", "dropoff_area", "same_zone"), prior_rows=4),
    Grouping(("do_location_id", "pickup_area", "same_zone"), prior_rows=4),
    Grouping(("lower_zone", "upper_zone"), prior_rows=0.5),
)
FARE_GROUPINGS = (*ROUTE_GROUPINGS, Grouping(("traffic_hour",), prior_rows=20))


def predict_trip_duration(
    fact: DataFrame, locations: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Fit pace (seconds per mile) on plausible trips before the cutoff and predict the duration of later ones."""
    # Floor the distance at 0.1 miles, below which duration is dominated by waiting rather than driving.
    distance = greatest("trip_distance", lit(0.1))
    trips = with_trip_features(
        fact.filter(has_plausible_distance() & has_plausible_duration()), locations
    )
    train, test = split_train_test(
        trips.withColumn("distance_band", log_bucket(distance, per_doubling=4)), cutoff
    )
    model = fit_effects(train, log(col("trip_duration") / distance), PACE_GROUPINGS)
    return model.predict(test, "log_pace").select(
        "service_type",
        "pickup_datetime",
        *ROUTE_KEY,
        "trip_distance",
        "trip_duration",
        (exp("log_pace") * distance).alias("predicted_seconds"),
    )


def quote_trip_fare(
    fact: DataFrame, locations: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Fit a fare model on the zones and hours of trips before the cutoff and quote fares for later trips."""
    fare = col("fare_amount").cast("double")
    train, test = split_train_test(
        with_trip_features(fact.filter(has_plausible_fare()), locations), cutoff
    )
    predictions = fit_effects(train, log(fare), FARE_GROUPINGS).predict(
        test, "log_fare"
    )
    return predictions.select(
        "service_type",
        "pickup_datetime",
        *ROUTE_KEY,
        fare.alias("fare_amount"),
        exp("log_fare").alias("quoted_fare"),
    )
