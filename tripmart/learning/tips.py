"""Binary classification of generous tips on trips paid by card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from tripmart.functions.numbers import is_finite
from tripmart.learning.effects import Grouping, fit_effects, probability
from tripmart.learning.features import log_bucket, split_train_test, with_trip_features
from tripmart.periods import DateLike
from tripmart.schemas import ROUTE_KEY

CARD_PAYMENT_TYPE = 1

TIP_GROUPINGS = (
    Grouping(("fare_band", "pickup_area"), prior_rows=1),
    Grouping(("traffic_hour",), prior_rows=5),
    Grouping(("pu_location_id",), prior_rows=20),
)


def classify_generous_tips(
    fact: DataFrame, locations: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Fit a classifier for tips of at least 20% of the fare on card trips before the cutoff, and score later ones."""
    fare = col("fare_amount").cast("double")
    tip = col("tip_amount").cast("double")
    card_trips = fact.filter(
        (col("payment_type") == CARD_PAYMENT_TYPE)
        & is_finite(fare)
        & (fare > 0)
        & is_finite(tip)
        & (tip >= 0)
    )
    is_generous = _to_cents(tip) * 5 >= _to_cents(fare)
    train, test = split_train_test(
        with_trip_features(card_trips, locations).withColumn(
            "fare_band", log_bucket(fare, 2)
        ),
        cutoff,
    )
    model = fit_effects(train, is_generous.cast("int"), TIP_GROUPINGS, logistic=True)
    return model.predict(test, "log_odds").select(
        "service_type",
        "pickup_datetime",
        *ROUTE_KEY,
        fare.alias("fare_amount"),
        is_generous.alias("generous"),
        probability(col("log_odds")).alias("probability"),
    )


def _to_cents(amount: Column) -> Column:
    return rint(F.round(amount, 2) * 100)
