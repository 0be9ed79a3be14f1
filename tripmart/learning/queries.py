"""Entry points that train and apply the models on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.learning import anomalies, forecast, regression, rhythms, tips
from tripmart.models.star import read_star
from tripmart.periods import DateLike, Period

TRAINING_CUTOFF = "2020-07-01"


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: DateLike = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of trips at or after the cutoff from distance, zones and pickup time."""
    return regression.predict_trip_duration(*read_star(spark, data_dir), cutoff)


def quote_trip_fare(
    spark: SparkSession, data_dir: str, cutoff: DateLike = TRAINING_CUTOFF
) -> DataFrame:
    """Quote fares for trips at or after the cutoff using only zones and pickup time."""
    return regression.quote_trip_fare(*read_star(spark, data_dir), cutoff)


def classify_generous_tips(
    spark: SparkSession, data_dir: str, cutoff: DateLike = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a tip of at least 20% of the fare for card trips at or after the cutoff."""
    return tips.classify_generous_tips(*read_star(spark, data_dir), cutoff)


def forecast_borough_demand(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2019-01-01",
    cutoff: DateLike = "2020-12-04",
    days: int = 28,
) -> DataFrame:
    """Forecast daily pickups per borough starting at the cutoff, using the history before it."""
    return forecast.forecast_borough_demand(
        *read_star(spark, data_dir), Period.of(start, cutoff), days
    )


def cluster_zone_rhythms(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by hourly demand profile."""
    return rhythms.cluster_zone_rhythms(read_star(spark, data_dir).fact, clusters)


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for meter faults and overcharging against a baseline fitted on plausible trips."""
    return anomalies.score_trip_anomalies(*read_star(spark, data_dir))
