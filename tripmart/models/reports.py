"""The daily report on staged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc

from tripmart.functions.times import trip_date
from tripmart.functions.trips import payment_label, trip_revenue
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ranks import top_n_rows

REPORT_KEY = ("trip_date", "taxi_type", "payment_type_name")
REPORT_MEASURES = (
    "total_passengers",
    "total_distance",
    "total_fare",
    "total_tips",
    "total_revenue",
    "avg_fare",
    "avg_trip_distance",
    "avg_passengers",
)


def join_payment_names(staged_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add ``payment_type_name`` to every trip, using ``unknown`` for null or unmatched codes."""
    joined_df = staged_df.join(
        broadcast_if_small(payments_df),
        col("payment_type") == col("payment_type_id"),
        "left",
    )
    return joined_df.select(
        *staged_df.columns,
        payment_label(col("payment_type_name")).alias("payment_type_name"),
    )


def daily_trips_report(
    staged_df: DataFrame, payments_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate trips by day, taxi type and payment type. Sums and averages ignore nulls.

    Payment types are labelled by name if the ``payments_df`` lookup is given, and by code otherwise.
    """
    if payments_df is None:
        labelled_df = staged_df.withColumn(
            "payment_type_name", payment_label(col("payment_type"))
        )
    else:
        labelled_df = join_payment_names(staged_df, payments_df)
    return (
        labelled_df.withColumn("trip_date", trip_date(col("pickup_datetime")))
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("trip_count"),
            F.sum("passenger_count").alias("total_passengers"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum("fare_amount").alias("total_fare"),
            F.sum("tip_amount").alias("total_tips"),
            F.sum(trip_revenue(col("fare_amount"), col("tip_amount"))).alias(
                "total_revenue"
            ),
            avg("fare_amount").alias("avg_fare"),
            avg("trip_distance").alias("avg_trip_distance"),
            avg("passenger_count").alias("avg_passengers"),
        )
    )


def top_payment_types(report_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top payment types by trip count, with their rank in ``place``. Ties are broken by name."""
    totals_df = report_df.groupBy("payment_type_name").agg(
        F.sum("trip_count").alias("trip_count")
    )
    return top_n_rows(
        totals_df, [desc("trip_count"), asc("payment_type_name")], limit, "place"
    )
