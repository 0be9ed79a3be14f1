from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    assert_rows_equal,
    create_df,
    create_df_from_dicts,
    collect_rows,
)
from tripmart.models import star
from tripmart.models.cleaning import CLEAN_TRIPS_SCHEMA, clean_trips, stage_trips
from tripmart.models.reports import daily_trips_report, top_payment_types
from tripmart.models.staging import stage_taxi
from tripmart.periods import Period
from tripmart.schemas import (
    GREEN_TRIPS_SCHEMA,
    INGESTED_TRIPS_SCHEMA,
    PAYMENT_LOOKUP_SCHEMA,
    YELLOW_TRIPS_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
)

NOON = datetime(2022, 1, 5, 12)


def test_revenue_excludes_trips_with_null_vendor_or_unmatched_zone(spark):
    base_trip = {
        "vendorid": 1,
        "tpep_pickup_datetime": NOON,
        "pulocationid": 1,
        "dolocationid": 2,
    }
    overrides = [
        {"total_amount": 0.1},
        {"total_amount": 0.2},
        {"pulocationid": 2},
        {"vendorid": None},
        {"pulocationid": None},
        {"dolocationid": 999},
    ]
    yellow_df = create_df_from_dicts(
        spark, [base_trip | override for override in overrides], YELLOW_TRIPS_SCHEMA
    )
    green_df = create_df_from_dicts(
        spark, [base_trip | {"vendorid": 4, "total_amount": -3.0}], GREEN_TRIPS_SCHEMA
    )
    locations_df = star.dim_locations(
        create_df(
            spark,
            [(1, "North", "Quay", None), (2, "North", "Quay", None)],
            ZONE_LOOKUP_SCHEMA,
        )
    )
    trips_df = star.union_trips(
        stage_taxi(yellow_df, "yellow"), stage_taxi(green_df, "green")
    )
    fact_df = star.fct_trips(trips_df, locations_df)
    assert_rows_equal(
        star.monthly_zone_revenue(fact_df, locations_df),
        [
            (date(2022, 1, 1), "yellow", 1, "Quay", Decimal("0.3"), 2),
            (date(2022, 1, 1), "yellow", 2, "Quay", None, 1),
            (None, "green", 1, "Quay", Decimal(-3), 1),
        ],
    )
    joined_df = star.join_vendor(
        fact_df.drop("vendor_name"), star.dim_vendors(trips_df)
    )
    assert_rows_equal(joined_df.select(*fact_df.columns), fact_df)


def test_clean_trips_conforms_raw_columns_and_types_to_schema(spark):
    raw_df = create_df(
        spark,
        [(NOON, "2.5", 7), (None, "1", 7)],
        "pickup_datetime timestamp_ntz, vendor_id string, extra int",
    )
    clean_df = clean_trips(raw_df, Period.of_year(2022))
    assert clean_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CLEAN_TRIPS_SCHEMA
    ]
    assert_rows_equal(
        clean_df.select("pickup_datetime", "vendor_id", "extra", "tip_amount"),
        [(NOON, 2, 7.0, None)],
    )


def test_staging_window_is_half_open_across_timestamp_formats(spark):
    in_window = [
        "2022-01-05 12:00:00",
        "  2022-01-05 13:00:00",
        "2022-01-06T11:59:59.999999",
    ]
    out_of_window = ["2022-01-05T11:59:59.999999", " 2022-01-06 12:00:00", "2022-01-05"]
    rows = [
        {"tpep_pickup_datetime": "NaT", "lpep_pickup_datetime": text}
        for text in in_window + out_of_window
    ]
    staged_df = stage_trips(
        create_df_from_dicts(spark, rows, INGESTED_TRIPS_SCHEMA),
        Period.of("2022-01-05 12:00", "2022-01-06 12:00"),
    )
    assert_rows_equal(
        staged_df.select("pickup_datetime"),
        [(datetime.fromisoformat(text.strip()),) for text in in_window],
    )


def test_null_tip_excludes_trip_from_revenue_only(spark):
    base_trip = {"pickup_datetime": NOON, "taxi_type": "green"}
    trips = [
        base_trip | {"fare_amount": 10.0, "tip_amount": 2.0},
        base_trip | {"fare_amount": 5.0},
    ]
    assert_rows_equal(
        daily_trips_report(create_df_from_dicts(spark, trips, CLEAN_TRIPS_SCHEMA)),
        [
            (
                NOON.date(),
                "green",
                "unknown",
                2,
                None,
                None,
                15.0,
                2.0,
                12.0,
                7.5,
                None,
                None,
            )
        ],
    )


def test_top_payment_types_groups_by_code_or_lookup_name(spark):
    trips_df = create_df_from_dicts(
        spark,
        [{"payment_type": code} for code in (1, 10, 2, 2, 6, None)],
        CLEAN_TRIPS_SCHEMA,
    )
    lookup_df = create_df(
        spark, [(1, "card"), (2, "cash"), (6, "unknown")], PAYMENT_LOOKUP_SCHEMA
    )
    assert collect_rows(top_payment_types(daily_trips_report(trips_df), 3)) == [
        ("2", 2, 1),
        ("1", 1, 2),
        ("10", 1, 3),
    ]
    by_name_df = top_payment_types(daily_trips_report(trips_df, lookup_df))
    assert_rows_equal(by_name_df, [("unknown", 3, 1), ("cash", 2, 2), ("card", 1, 3)])
