from datetime import date

import pytest

from tests.support import (
    NAN,
    assert_rows_equal,
    create_df,
    create_df_from_dicts,
    collect_rows,
)
from tripmart.models.cleaning import CLEAN_TRIPS_SCHEMA
from tripmart.models.reports import daily_trips_report
from tripmart.quality.anomalies import route_fare_outliers
from tripmart.quality.checks import (
    QueryCheck,
    accepted_values,
    non_negative,
    not_null,
    positive,
    primary_key,
    run_checks,
    unique,
)
from tripmart.quality.gates import publish_checked_days, quarantine_invalid_trips
from tripmart.schemas import INGESTED_TRIPS_SCHEMA

SCHEMA = "id int, amount double, code string"
VALID_ROWS = [(1, 1.0, "a"), (2, 2.0, "it's")]
INVALID_ROWS = [
    (1, -1.0, "a"),
    (1, 0.0, "A"),
    (None, -1e-9, None),
    (None, NAN, None),
    (3, None, ""),
]


@pytest.mark.parametrize(
    ("check", "violations"),
    [
        (not_null("amount"), 1),
        (positive("amount"), 3),
        (non_negative("amount"), 2),
        (non_negative("amount", tolerance=1e-6), 1),
        (accepted_values("id", [1, 2]), 1),
        (accepted_values("code", ["a", "it's"]), 2),
        (unique("id"), 2),
        (primary_key("id"), 4),
        (primary_key("id", "code"), 2),
        (QueryCheck("refunds", "SELECT count(*) FROM {table} WHERE amount < 0"), 2),
    ],
)
def test_check_passes_valid_and_empty_tables_and_counts_violations(
    spark, check, violations
):
    for rows, expected in ((VALID_ROWS, 0), ([], 0), (INVALID_ROWS, violations)):
        result_df = run_checks(create_df(spark, rows, SCHEMA), [check])
        assert collect_rows(result_df) == [
            (check.name, len(rows), expected, expected == 0)
        ]


@pytest.mark.parametrize(
    ("value", "expected", "violations"),
    [
        ("count(*)", 5, 3),
        ("avg(amount)", 1.5, 0),
        ("min(code)", "b", 1),
        ("min(code)", "a", 0),
        ("max(NULL)", 0, 1),
    ],
)
def test_query_check_compares_any_scalar_type(spark, value, expected, violations):
    check = QueryCheck("custom", f"SELECT {value} FROM {{table}}", expected)
    assert (
        run_checks(create_df(spark, VALID_ROWS, SCHEMA), [check]).first().violations
        == violations
    )


def test_quarantine_stores_raw_rows_with_first_failure_reason(spark, warehouse):
    valid_row = {"tpep_pickup_datetime": "2022-01-01 10:00:00", "taxi_type": "yellow"}
    valid_row |= dict.fromkeys(
        ("vendor_id", "pu_location_id", "do_location_id", "total_amount"), 1.0
    )
    overrides_by_reason = {
        "no_pickup": {"tpep_pickup_datetime": "NaT", "vendor_id": None},
        "null_key": {"vendor_id": NAN, "total_amount": -1.0},
        "negative_amount": {"fare_amount": -1.0, "trip_distance": -1.0},
        "negative_distance": {"trip_distance": -1.0},
    }
    raw_df = create_df_from_dicts(
        spark,
        [
            valid_row | overrides
            for overrides in (*overrides_by_reason.values(), {"total_amount": NAN})
        ],
        INGESTED_TRIPS_SCHEMA,
    )
    valid_table = warehouse.table("valid")
    quarantine_table = warehouse.table("quarantine")
    quarantine_invalid_trips(raw_df, valid_table, quarantine_table)
    assert (valid_table.read().columns, valid_table.read().count()) == (
        CLEAN_TRIPS_SCHEMA.names,
        1,
    )
    assert_rows_equal(
        quarantine_table.read(),
        [
            (*row, reason)
            for row, reason in zip(
                collect_rows(raw_df), overrides_by_reason, strict=False
            )
        ],
    )


def test_one_invalid_row_blocks_publishing_its_entire_day(spark, warehouse):
    first_day = date(2022, 1, 1)
    second_day = date(2022, 1, 2)
    fares = [
        (first_day, 5.0),
        (first_day, -1.0),
        (second_day, -1e-7),
        (second_day, NAN),
    ]
    rows = [
        {
            "trip_date": day,
            "payment_type_name": "1",
            "trip_count": 2,
            "total_fare": fare,
        }
        for day, fare in fares
    ]
    report_df = create_df_from_dicts(
        spark,
        rows,
        daily_trips_report(create_df_from_dicts(spark, [], CLEAN_TRIPS_SCHEMA)).schema,
    )
    for _ in range(2):
        daily_status_df = publish_checked_days(
            report_df, warehouse.table("published"), warehouse.table("held")
        )
        assert_rows_equal(
            daily_status_df, [(first_day, 2, 1, False, 0), (second_day, 2, 0, True, 4)]
        )


def test_fare_at_iqr_bound_is_not_an_outlier(spark):
    # The quartiles are 10.1 and 10.3, so the 1.5 * IQR bounds are 9.8 and 10.6.
    fares = [9.799999999, 9.8, 10.1, 10.1, 10.2, 10.2, 10.3, 10.3, 10.6, 10.600000001]
    route_schema = "pu_location_id int, do_location_id int"
    schema = f"service_type string, pickup_datetime timestamp_ntz, {route_schema}, fare_amount double"
    outliers_df = route_fare_outliers(
        create_df(spark, [("green", None, 1, 2, fare) for fare in fares], schema)
    )
    assert sorted(str(row.fare_amount) for row in outliers_df.collect()) == [
        "10.600000001",
        "9.799999999",
    ]
