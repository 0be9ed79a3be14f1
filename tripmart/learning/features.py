"""Categorical features for the trip models. All features are non-null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, greatest, hour, least, lit, log2

from tripmart.functions.times import iso_weekday, timestamp_ntz_lit
from tripmart.models.star import join_location
from tripmart.periods import DateLike
from tripmart.schemas import ROUTE_KEY

# An area is a (borough, service zone) pair, hashed to a numeric key that is cheap to group and join on.
_AREA_KEY_SQL = "xxhash64(borough, isnull(borough), service_zone)"


def with_trip_features(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the features available before a trip starts: its areas, undirected route and traffic hour."""
    pickup = col("pickup_datetime")
    return (
        fact.transform(
            join_location, locations, "pu_location_id", pickup_area=_AREA_KEY_SQL
        )
        .transform(
            join_location, locations, "do_location_id", dropoff_area=_AREA_KEY_SQL
        )
        .withColumns(
            {
                "same_zone": col("pu_location_id") == col("do_location_id"),
                "lower_zone": least(*ROUTE_KEY),
                "upper_zone": greatest(*ROUTE_KEY),
                # 0-23 on weekdays, 24-47 on weekends, and -1 if the pickup time is null.
                "traffic_hour": coalesce(
                    hour(pickup) + 24 * (iso_weekday(pickup) > 5).cast("int"), lit(-1)
                ),
            }
        )
    )


def log_bucket(value: Column, per_doubling: int) -> Column:
    """Return the log-scale bucket index of a positive value."""
    return floor(log2(value) * per_doubling)


def split_train_test(trips: DataFrame, cutoff: DateLike) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time into a training set before the cutoff and a test set at or after it."""
    is_train = col("pickup_datetime") < timestamp_ntz_lit(cutoff)
    return trips.filter(is_train), trips.filter(~is_train)
