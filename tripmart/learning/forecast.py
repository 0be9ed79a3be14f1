"""Forecasting daily pickups per borough."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, explode, floor, lit, weekday

from tripmart.execution import materialize
from tripmart.functions.times import calendar_days, trip_date
from tripmart.models.star import join_location
from tripmart.operators.filters import filter_not_null, filter_window
from tripmart.periods import Period

LEVEL_HALF_LIFE_WEEKS = 3
WEEKDAY_HALF_LIFE_WEEKS = 52
# Pseudocount added to each day of the week to smooth the seasonality of low-volume boroughs.
WEEKDAY_PRIOR_TRIPS = 10


def forecast_borough_demand(
    fact: DataFrame, locations: DataFrame, history: Period, days: int = 28
) -> DataFrame:
    """Return forecast and actual pickups per borough for the days after ``history``.

    The forecast is the borough's weekly level times its day-of-week share. Both use exponentially
    weighted means over the full history, including days with no trips. The level has a short half-life
    so that it tracks drops and recoveries in demand, while the shares have a long one.
    """
    if (history.end - history.start).days < 7 or days < 1:
        raise ValueError(
            "A forecast needs at least a week of history and a day to forecast"
        )
    period = Period(history.start, history.end + timedelta(days=days))
    boroughs = filter_not_null(locations, "borough")
    pickups = (
        filter_window(fact, "pickup_datetime", period)
        .transform(join_location, boroughs, "pu_location_id", borough="borough")
        .select(
            "borough",
            trip_date(col("pickup_datetime")).alias("day"),
            lit(1).alias("trips"),
        )
    )
    date_spine = (
        boroughs.select("borough")
        .distinct()
        .select("borough", explode(calendar_days(period)), lit(0))
    )
    daily = materialize(
        pickups.union(date_spine)
        .groupBy("borough", "day")
        .agg(F.sum("trips").alias("trips"))
    )
    daily = daily.withColumn("weekday", weekday("day"))

    weeks_ago = floor((date_diff(lit(history.end.date()), "day") - 1) / 7)
    level_weight, share_weight = (
        F.pow(0.5, weeks_ago / weeks)
        for weeks in (LEVEL_HALF_LIFE_WEEKS, WEEKDAY_HALF_LIFE_WEEKS)
    )
    trips = col("trips")
    borough_window = Window.partitionBy("borough")
    weekday_share = col("usual") / F.sum("usual").over(borough_window)
    weekday_forecasts = (
        daily.filter(weeks_ago >= 0)
        .groupBy("borough", "weekday")
        .agg(
            (F.sum(trips * level_weight) / F.sum(level_weight)).alias("recent"),
            (
                (F.sum(trips * share_weight) + WEEKDAY_PRIOR_TRIPS)
                / F.sum(share_weight)
            ).alias("usual"),
        )
        .withColumn(
            "forecast_trips", F.sum("recent").over(borough_window) * weekday_share
        )
    )
    forecasts = daily.filter(weeks_ago < 0).join(
        weekday_forecasts, ["borough", "weekday"]
    )
    return forecasts.selectExpr(
        "borough", "day AS forecast_date", "trips AS actual_trips", "forecast_trips"
    )
