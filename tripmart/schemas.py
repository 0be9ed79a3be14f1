"""Source table schemas and the keys that identify a trip."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


YELLOW_TRIPS_SCHEMA = schema_of(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)

GREEN_TRIPS_SCHEMA = schema_of(
    vendorid=BIGINT,
    lpep_pickup_datetime=TIMESTAMP_NTZ,
    lpep_dropoff_datetime=TIMESTAMP_NTZ,
    store_and_fwd_flag=STRING,
    ratecodeid=BIGINT,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    payment_type=BIGINT,
    trip_type=BIGINT,
    congestion_surcharge=DOUBLE,
)

FHV_TRIPS_SCHEMA = schema_of(
    dispatching_base_num=STRING,
    pickup_datetime=STRING,
    dropoff_datetime=STRING,
    pulocationid=STRING,
    dolocationid=STRING,
    sr_flag=STRING,
    affiliated_base_number=STRING,
)

INGESTED_TRIPS_SCHEMA = schema_of(
    vendor_id=DOUBLE,
    tpep_pickup_datetime=STRING,
    tpep_dropoff_datetime=STRING,
    lpep_pickup_datetime=STRING,
    lpep_dropoff_datetime=STRING,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecode_id=DOUBLE,
    store_and_fwd_flag=STRING,
    pu_location_id=DOUBLE,
    do_location_id=DOUBLE,
    payment_type=DOUBLE,
    trip_type=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    extracted_at=TIMESTAMP_NTZ,
    _source_url=STRING,
    taxi_type=STRING,
)

LANDED_FILES_SCHEMA = schema_of(
    file_id=BIGINT,
    taxi_type=STRING,
    file_month=DATE,
    file_format=STRING,
    source_url=STRING,
    header_line=STRING,
    landed_at=TIMESTAMP_NTZ,
)

LANDED_LINES_SCHEMA = schema_of(line_id=BIGINT, file_id=BIGINT, line_text=STRING)

ZONE_LOOKUP_SCHEMA = schema_of(
    locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING
)

PAYMENT_LOOKUP_SCHEMA = schema_of(payment_type_id=BIGINT, payment_type_name=STRING)

# Trips have no id, so duplicates are identified by one of these natural keys.
TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "pu_location_id",
    "do_location_id",
    "total_amount",
)
COMPOSITE_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
)

ROUTE_KEY = ("pu_location_id", "do_location_id")


@dataclass(frozen=True)
class TaxiLayout:
    """Source schema and pickup/dropoff timestamp column names for a taxi type."""

    schema: StructType
    pickup: str
    dropoff: str


TAXI_LAYOUTS = {
    "yellow": TaxiLayout(
        YELLOW_TRIPS_SCHEMA, "tpep_pickup_datetime", "tpep_dropoff_datetime"
    ),
    "green": TaxiLayout(
        GREEN_TRIPS_SCHEMA, "lpep_pickup_datetime", "lpep_dropoff_datetime"
    ),
}
TAXI_TYPES = tuple(TAXI_LAYOUTS)
TAXI_SCHEMAS = {taxi_type: layout.schema for taxi_type, layout in TAXI_LAYOUTS.items()}
