"""Revenue and fare metrics by period and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    grouping_id,
    quarter,
    row_number,
    trunc,
    unix_date,
    year,
)

from tripmart.functions.numbers import (
    is_finite,
    money_difference,
    money_or_zero,
    money_sum,
    ratio,
)
from tripmart.functions.times import month_start, trip_date
from tripmart.models.star import join_location
from tripmart.operators.filters import filter_not_null
from tripmart.operators.ranks import exact_percentiles


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Compute quarterly revenue and year-over-year growth per service."""
    quarterly_revenue = (
        filter_not_null(fact, "pickup_datetime")
        .groupBy(
            "service_type",
            trunc(trip_date(col("pickup_datetime")), "quarter").alias("quarter_start"),
        )
        .agg(
            F.count("*").alias("trip_count"), money_sum("total_amount").alias("revenue")
        )
    )
    quarter_window = Window.partitionBy("service_type", quarter("quarter_start"))
    prior_year_window = quarter_window.orderBy(year("quarter_start")).rangeBetween(
        -1, -1
    )
    revenue = col("revenue")
    prior_revenue = col("prior_revenue")
    with_prior_year = quarterly_revenue.withColumn(
        "prior_revenue", F.max(revenue).over(prior_year_window)
    )
    return with_prior_year.withColumn(
        "growth", ratio(money_difference(revenue, [prior_revenue]), prior_revenue)
    )


def top_zones_by_month(monthly_revenue: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` pickup zones by revenue per month and service, with their revenue share."""
    revenue = col("revenue_monthly_total_amount")
    month_service_window = Window.partitionBy("revenue_month", "service_type")
    ranked = filter_not_null(
        monthly_revenue, "revenue_month", "revenue_monthly_total_amount"
    ).select(
        "revenue_month",
        "service_type",
        row_number()
        .over(month_service_window.orderBy(revenue.desc(), "pu_location_id"))
        .alias("place"),
        "pu_location_id",
        "pickup_zone",
        revenue.alias("revenue"),
        ratio(revenue, F.sum(revenue).over(month_service_window)).alias(
            "revenue_share"
        ),
    )
    return ranked.filter(col("place") <= count)


def revenue_rollup(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up trips, revenue and tips into a grand total (``depth`` 0) and by service, borough and pickup zone (1-3).

    Trips are pre-aggregated by zone so that the rollup does not expand every trip into four rows.
    """
    zone_totals = fact.groupBy("service_type", "pu_location_id").agg(
        F.count("*").alias("trip_count"),
        money_sum("total_amount").alias("revenue"),
        money_sum("tip_amount").alias("tips"),
    )
    levels = ("service_type", "borough", "pu_location_id")
    measures = ("trip_count", "revenue", "tips")
    depth = len(levels) - bit_count(grouping_id())
    return (
        join_location(zone_totals, locations, "pu_location_id", borough="borough")
        .rollup(*levels)
        .agg(depth.alias("depth"), *[F.sum(name).alias(name) for name in measures])
        .select("depth", *levels, *measures)
    )


def rolling_zone_revenue(fact: DataFrame) -> DataFrame:
    """Compute daily revenue per pickup zone, with trailing seven-day and month-to-date totals."""
    daily_revenue = (
        filter_not_null(fact, "pickup_datetime")
        .groupBy(
            "pu_location_id", trip_date(col("pickup_datetime")).alias("pickup_date")
        )
        .agg(money_or_zero(money_sum("total_amount")).alias("day_revenue"))
    )
    seven_day_window = (
        Window.partitionBy("pu_location_id")
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy(
        "pu_location_id", month_start(col("pickup_date"))
    ).orderBy("pickup_date")
    return daily_revenue.withColumn(
        "week_revenue", F.sum("day_revenue").over(seven_day_window)
    ).withColumn("month_to_date_revenue", F.sum("day_revenue").over(mtd_window))


def monthly_fare_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of positive fares per service and month."""
    fare = col("fare_amount").cast("double")
    fares = (
        filter_not_null(fact, "pickup_datetime")
        .filter(is_finite(fare) & (fare > 0))
        .select(
            "service_type",
            month_start(col("pickup_datetime")).alias("pickup_month"),
            fare.alias("fare"),
        )
    )
    percentiles = exact_percentiles(
        fares,
        ["service_type", "pickup_month"],
        "fare",
        {"p50": 50, "p90": 90, "p99": 99},
    )
    return percentiles.withColumnRenamed("group_rows", "trip_count")
