"""Data quality gates that quarantine invalid rows instead of publishing or dropping them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from tripmart.execution import run_concurrently, materialize
from tripmart.models.cleaning import clean_trips, typed_column
from tripmart.operators.columns import pushdown_barrier
from tripmart.quality.suites import REPORT_CHECKS
from tripmart.schemas import TRIP_KEY
from tripmart.sinks.warehouse import Table

VALID = "valid"


def classify_trip(raw_df: DataFrame) -> Column:
    """Return the first validation rule that a raw row fails, or ``valid`` if it passes all of them."""
    key_null_conditions = [
        typed_column(raw_df, name).isNull()
        for name in TRIP_KEY
        if name != "pickup_datetime"
    ]
    fare = typed_column(raw_df, "fare_amount")
    total = typed_column(raw_df, "total_amount")
    return (
        when(typed_column(raw_df, "pickup_datetime").isNull(), "no_pickup")
        .when(reduce(or_, key_null_conditions), "null_key")
        .when((fare < 0) | (total < 0), "negative_amount")
        .when(typed_column(raw_df, "trip_distance") < 0, "negative_distance")
        .otherwise(VALID)
    )


def quarantine_invalid_trips(
    raw_df: DataFrame, valid_table: Table, quarantine_table: Table
) -> DataFrame:
    """Write cleaned valid rows, quarantine invalid raw rows with a ``reason``, and return the written row counts."""
    classified_df = raw_df.select(
        "*", pushdown_barrier({"reason": classify_trip(raw_df)})
    )
    is_valid = col("reason") == VALID
    run_concurrently(
        raw_df.sparkSession,
        [
            lambda: valid_table.replace(clean_trips(classified_df.filter(is_valid))),
            lambda: quarantine_table.replace(classified_df.filter(~is_valid)),
        ],
    )
    valid_outcomes = valid_table.read().select("taxi_type", lit(VALID).alias("outcome"))
    return (
        valid_outcomes.union(quarantine_table.read().select("taxi_type", "reason"))
        .groupBy("taxi_type", "outcome")
        .agg(count("*").alias("row_count"))
    )


def publish_checked_days(
    report_df: DataFrame, published_table: Table, quarantine_table: Table
) -> DataFrame:
    """Publish days whose rows all pass the report checks, quarantine the rest, and return each day's status."""
    has_violation = reduce(or_, [check.violated() for check in REPORT_CHECKS])
    # Materialize once so that both writes see the same check results and each day goes to exactly one table.
    flagged_df = materialize(
        report_df.withColumn(
            "_held", bool_or(has_violation).over(Window.partitionBy("trip_date"))
        )
    )
    run_concurrently(
        report_df.sparkSession,
        [
            lambda: published_table.replace(
                flagged_df.filter("NOT _held").drop("_held")
            ),
            lambda: quarantine_table.replace(flagged_df.filter("_held").drop("_held")),
        ],
    )
    published_df = published_table.read().withColumn("published", lit(True))
    return (
        published_df.unionByName(
            quarantine_table.read().withColumn("published", lit(False))
        )
        .groupBy("trip_date")
        .agg(
            count("*").alias("report_rows"),
            count_if(has_violation).alias("failing_rows"),
            bool_and("published").alias("published"),
            F.sum(when(col("published"), col("trip_count")).otherwise(0)).alias(
                "published_trips"
            ),
        )
    )
