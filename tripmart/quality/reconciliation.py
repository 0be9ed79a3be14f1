"""Row count and amount reconciliation. Inputs are conformed trips, including those excluded from the fact table."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from tripmart.functions.numbers import (
    is_finite,
    to_money,
    money_difference,
    money_or_zero,
)
from tripmart.functions.times import month_start
from tripmart.models.staging import CHARGE_COLUMNS
from tripmart.operators.columns import pushdown_barrier
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import ROUTE_KEY

_BILLED_CHARGE_COLUMNS = (*CHARGE_COLUMNS, "congestion_surcharge")


def reconcile_fact_rows(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return fact row counts, excluded trip counts by reason, and the excluded amount per service and month."""
    joined_df = trips
    for id_column in ROUTE_KEY:
        lookup_df = locations.selectExpr(
            f"location_id AS {id_column}", f"true AS {id_column}_known"
        )
        joined_df = joined_df.join(broadcast_if_small(lookup_df), id_column, "left")
    outcome = (
        when(isnull("vendor_id"), "no_vendor")
        .when(isnull("pu_location_id") | isnull("do_location_id"), "null_location")
        .when(
            isnull("pu_location_id_known") | isnull("do_location_id_known"),
            "unknown_location",
        )
        .otherwise("fact_rows")
    )
    outcome_names = ("no_vendor", "null_location", "unknown_location", "fact_rows")
    return joined_df.groupBy(
        "service_type", month_start(col("pickup_datetime")).alias("pickup_month")
    ).agg(
        count("*").alias("raw_rows"),
        *[count_if(outcome == name).alias(name) for name in outcome_names],
        money_or_zero(
            F.sum(when(outcome != "fact_rows", to_money(col("total_amount"))))
        ).alias("lost_amount"),
    )


def reconcile_fare_components(trips: DataFrame) -> DataFrame:
    """Summarize totals that differ from the sum of their charges by a cent or more, per service, vendor and month."""
    total = col("total_amount")
    charges = [coalesce(name, lit(0.0)) for name in _BILLED_CHARGE_COLUMNS]
    # Double precision is enough to confirm most totals. Use the slower decimal arithmetic only for the rest.
    in_safe_range = greatest(*map(F.abs, charges)) < 1e9
    needs_exact_check = ~(in_safe_range & (F.abs(total - reduce(add, charges)) < 0.005))
    exact_difference = money_difference(
        to_money(total), [money_or_zero(to_money(charge)) for charge in charges]
    )

    difference = col("difference")
    one_cent = expr("0.01")
    mismatch_amount = when(F.abs(difference) >= one_cent, difference)
    return (
        trips.filter((F.abs(total) < 1e9) | to_money(total).isNotNull())
        .select(
            "*",
            pushdown_barrier({"difference": when(needs_exact_check, exact_difference)}),
        )
        .groupBy(
            "service_type",
            "vendor_id",
            month_start(col("pickup_datetime")).alias("pickup_month"),
        )
        .agg(
            count("*").alias("checked_trips"),
            count(mismatch_amount).alias("mismatched_trips"),
            money_or_zero(F.sum(mismatch_amount)).alias("net_difference"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds to charges for the same trip and amount. Each charge offsets at most one refund."""
    total = col("total_amount")
    match_keys = (
        "service_type",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEY,
    )
    return (
        trips.filter(is_finite(total) & (total != 0))
        .groupBy(*match_keys, F.abs(total).alias("amount"))
        .agg(
            count_if(total < 0).alias("refund_rows"),
            count_if(total > 0).alias("charge_rows"),
        )
        .filter("refund_rows > 0")
        .withColumn("unmatched_refunds", expr("greatest(refund_rows - charge_rows, 0)"))
    )
