"""The star schema: vendor and location dimensions, the trip fact table and monthly revenue per zone.

Each model is one SQL statement with placeholders for its inputs. The functions below run these
statements on DataFrames; the warehouse registers the same SQL as views over tables.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmart.execution import sql_with_inputs
from tripmart.functions.numbers import money_sum_sql
from tripmart.functions.trips import trip_duration_sql, vendor_name_sql
from tripmart.models.staging import AMOUNT_COLUMNS, STAGED_COLUMNS, union_taxi_trips
from tripmart.operators.filters import filter_not_null
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import DOUBLE, TAXI_TYPES
from tripmart.sources.tables import SourceTables

UNION_TRIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT {', '.join(STAGED_COLUMNS)}, '{taxi_type}' AS service_type FROM {{{taxi_type}}}"
    for taxi_type in TAXI_TYPES
)

DIM_VENDORS_SQL = f"SELECT vendor_id, {vendor_name_sql('vendor_id')} AS vendor_name FROM {{trips}} GROUP BY vendor_id"

DIM_LOCATIONS_SQL = (
    "SELECT locationid AS location_id, borough, zone, service_zone FROM {zones}"
)

# Derive the vendor name from its id. Joining the vendor dimension would scan all trips a second time.
FCT_TRIPS_SQL = f"""
SELECT vendor_id, {vendor_name_sql("vendor_id")} AS vendor_name, service_type, rate_code_id,
       pu_location_id, origin.zone AS pickup_zone, do_location_id, destination.zone AS dropoff_zone,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       {", ".join(AMOUNT_COLUMNS)}, payment_type,
       {trip_duration_sql("pickup_datetime", "dropoff_datetime")} AS trip_duration
FROM {{trips}}
JOIN {{locations}} AS origin ON origin.location_id = pu_location_id
JOIN {{locations}} AS destination ON destination.location_id = do_location_id
"""


def monthly_zone_revenue_sql(revenue_expr: str = "sum(total_amount)") -> str:
    """Build the monthly revenue query. Zone names are joined after aggregation to avoid hashing them per trip."""
    return f"""
    SELECT revenue_month, service_type, pu_location_id, zone AS pickup_zone,
           revenue AS revenue_monthly_total_amount, trips AS total_monthly_trips
    FROM (
        SELECT trunc(CAST(pickup_datetime AS DATE), 'month') AS revenue_month, service_type, pu_location_id,
               {revenue_expr} AS revenue, count(*) AS trips
        FROM {{fact}}
        GROUP BY ALL
    )
    JOIN {{locations}} ON location_id = pu_location_id
    """


def union_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Union staged yellow and green trips, tagged with ``service_type``. Duplicates are kept."""
    return sql_with_inputs(UNION_TRIPS_SQL, yellow=yellow, green=green)


def dim_vendors(trips: DataFrame) -> DataFrame:
    """Build the vendor dimension from the distinct meter vendors in the trips."""
    return sql_with_inputs(DIM_VENDORS_SQL, trips=trips)


def dim_locations(zones: DataFrame) -> DataFrame:
    """Build the location dimension from the zone lookup. Ids that share a name remain separate rows."""
    return sql_with_inputs(DIM_LOCATIONS_SQL, zones=zones)


def fct_trips(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Enrich trips with vendor name, zone names and duration, dropping those where either zone is unmatched."""
    return sql_with_inputs(
        FCT_TRIPS_SQL, trips=trips, locations=broadcast_if_small(locations)
    )


def monthly_zone_revenue(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate exact revenue and trip count by month, service and pickup zone. Null pickup times get a null month."""
    is_double = fact.schema["total_amount"].dataType == DOUBLE
    query = (
        monthly_zone_revenue_sql(money_sum_sql("total_amount"))
        if is_double
        else monthly_zone_revenue_sql()
    )
    return sql_with_inputs(query, fact=fact, locations=broadcast_if_small(locations))


class StarTables(NamedTuple):
    """Inputs to the analyses: the trip fact table and the location dimension."""

    fact: DataFrame
    locations: DataFrame


def read_star(spark: SparkSession, data_dir: str) -> StarTables:
    """Build the star schema directly from a directory of source tables. Amounts remain unrounded doubles."""
    source = SourceTables(spark, data_dir)
    locations = dim_locations(source.zones)
    return StarTables(
        fct_trips(
            filter_not_null(union_taxi_trips(source.taxis), "vendor_id"), locations
        ),
        locations,
    )


def join_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Inner join a vendor dimension, such as a manually maintained one, to add ``vendor_name``."""
    return trips.join(
        broadcast_if_small(vendors.select("vendor_id", "vendor_name")), "vendor_id"
    )


def join_location(
    rows: DataFrame, locations: DataFrame, id_column: str, **attributes: str
) -> DataFrame:
    """Inner join the location dimension on ``id_column``, adding ``attributes`` given as ``alias="column"``."""
    alias_exprs = [f"{attribute} AS {alias}" for alias, attribute in attributes.items()]
    lookup = locations.selectExpr(f"location_id AS {id_column}", *alias_exprs)
    return rows.join(broadcast_if_small(lookup), id_column).select(
        *rows.columns, *attributes
    )


def starter_ids(spark: SparkSession) -> DataFrame:
    """Return the ids 1 and null. This model has no inputs and serves as a smoke test for warehouse writes."""
    return spark.sql("SELECT explode(array(1, NULL)) AS id")
