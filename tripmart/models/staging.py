"""Conform raw yellow, green and for-hire trips to common column names and types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripmart.functions.numbers import to_money
from tripmart.operators.columns import select_typed_columns, union_all
from tripmart.operators.filters import filter_not_null
from tripmart.schemas import BIGINT, TAXI_LAYOUTS, STRING, TIMESTAMP_NTZ

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
)
AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")
STAGED_COLUMNS = (
    "vendor_id",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *AMOUNT_COLUMNS,
    "payment_type",
)

_RAW_NAMES = {
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
    "pu_location_id": "pulocationid",
    "do_location_id": "dolocationid",
}
# Yellow taxis are street-hail only (trip type 1), so they have no e-hail fee.
_IMPLIED_VALUES = {
    "yellow": {"trip_type": "CAST(1 AS BIGINT)", "ehail_fee": "CAST(NULL AS DOUBLE)"}
}

_FHV_TYPES = {
    "dispatching_base_num": STRING,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
    "pulocationid": BIGINT,
    "dolocationid": BIGINT,
    "sr_flag": BIGINT,
    "affiliated_base_number": STRING,
}


def conform_trips(raw_df: DataFrame, taxi_type: str) -> DataFrame:
    """Map raw columns to staging names and add ``service_type``. All rows are kept and amounts remain doubles."""
    layout = TAXI_LAYOUTS[taxi_type]
    source_exprs = {
        **_RAW_NAMES,
        **_IMPLIED_VALUES.get(taxi_type, {}),
        "pickup_datetime": layout.pickup,
        "dropoff_datetime": layout.dropoff,
        "service_type": f"'{taxi_type}'",
    }
    output_columns = (*STAGED_COLUMNS, "congestion_surcharge", "service_type")
    return raw_df.selectExpr(
        *[f"{source_exprs.get(name, name)} AS {name}" for name in output_columns]
    )


def union_taxi_trips(raw_by_taxi_type: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and union the trips of all taxi types."""
    return union_all(
        conform_trips(raw_df, taxi_type)
        for taxi_type, raw_df in raw_by_taxi_type.items()
    )


def cast_amounts_to_decimal(trips_df: DataFrame) -> DataFrame:
    """Cast the amount columns of conformed trips to decimals."""
    return trips_df.withColumns({name: to_money(col(name)) for name in AMOUNT_COLUMNS})


def stage_taxi(raw_df: DataFrame, taxi_type: str) -> DataFrame:
    """Return yellow or green trips with a non-null vendor, in the staging schema. Duplicates are kept."""
    return cast_amounts_to_decimal(
        filter_not_null(conform_trips(raw_df, taxi_type), "vendor_id")
    ).select(*STAGED_COLUMNS)


def stage_fhv(raw_df: DataFrame) -> DataFrame:
    """Return all for-hire trips with typed timestamp and numeric columns. Unparseable values become null."""
    return select_typed_columns(raw_df, _FHV_TYPES).withColumnsRenamed(
        {raw_name: name for name, raw_name in _RAW_NAMES.items()}
    )


def union_services(trips_df: DataFrame, staged_fhv_df: DataFrame) -> DataFrame:
    """Union the timestamps and zones of taxi and for-hire trips. For-hire rows get ``service_type`` ``fhv``."""
    common_columns = (
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
    )
    return trips_df.select("service_type", *common_columns).union(
        staged_fhv_df.select(lit("fhv"), *common_columns)
    )
