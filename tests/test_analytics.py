from datetime import date, datetime
from decimal import Decimal

from tests.support import assert_rows_equal, create_df
from tripmart.analytics.demand import fhv_base_activity, peak_concurrent_trips
from tripmart.analytics.revenue import quarterly_revenue_growth, rolling_zone_revenue

REVENUE_SCHEMA = "service_type string, pu_location_id bigint, pickup_datetime timestamp_ntz, total_amount double"


def make_timestamp(day, hour=0, minute=0):
    return datetime(2020, 1, day, hour, minute)


def test_trip_concurrency_excludes_dropoff_time_and_spans_midnight(spark):
    back_to_back = [
        (make_timestamp(1, 8), make_timestamp(1, 9)),
        (make_timestamp(1, 9), make_timestamp(1, 10)),
    ]
    overnight = [
        (make_timestamp(3, 23), make_timestamp(4, 1)),
        (make_timestamp(3, 23, 30), make_timestamp(4, 0, 1)),
        (make_timestamp(3, 23, 59), make_timestamp(4)),
    ]
    ending_at_midnight = (make_timestamp(6), make_timestamp(7))
    too_long = (make_timestamp(9), make_timestamp(10, 0, 1))
    trips = [
        ("green", *interval)
        for interval in (*back_to_back, *overnight, ending_at_midnight, too_long)
    ]
    schema = "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    peaks_df = peak_concurrent_trips(create_df(spark, trips, schema)).select(
        "peak_trips", "peak_at"
    )
    assert_rows_equal(
        peaks_df,
        [
            (1, make_timestamp(1, 8)),
            (3, make_timestamp(3, 23, 59)),
            (2, make_timestamp(4)),
            (1, make_timestamp(6)),
        ],
    )


def test_rolling_week_window_spans_days_not_rows(spark):
    totals = {
        make_timestamp(25): 1.0,
        make_timestamp(26): 10.0,
        make_timestamp(31): None,
        datetime(2020, 2, 1): 100.0,
    }
    rolling_df = rolling_zone_revenue(
        create_df(
            spark, [("green", 1, *item) for item in totals.items()], REVENUE_SCHEMA
        )
    )
    revenue_df = rolling_df.select(
        "day_revenue", "week_revenue", "month_to_date_revenue"
    )
    assert_rows_equal(
        revenue_df, [(1, 1, 1), (10, 11, 11), (0, 11, 11), (100, 110, 100)]
    )


def test_yoy_growth_requires_nonzero_prior_year_revenue(spark):
    totals = {2016: 5.0, 2018: 0.0, 2019: 8.0, 2020: 10.0}
    trips = [
        ("green", 1, datetime(year, 6, 30), total) for year, total in totals.items()
    ]
    growth_df = quarterly_revenue_growth(create_df(spark, trips, REVENUE_SCHEMA))
    assert_rows_equal(
        growth_df.selectExpr("year(quarter_start)", "prior_revenue", "growth"),
        [
            (2016, None, None),
            (2018, None, None),
            (2019, Decimal(0), None),
            (2020, Decimal(8), 0.25),
        ],
    )


def test_base_activity_excludes_self_affiliation_after_normalization(spark):
    trips = [
        ("b1", " B1", make_timestamp(1), None),
        ("B1 ", "b2", make_timestamp(31), 1),
        ("B1", "B2", make_timestamp(31, 5), 0),
        ("", "B2", make_timestamp(2), 1),
    ]
    schema = "dispatching_base_num string, affiliated_base_number string, pickup_datetime timestamp_ntz, sr_flag bigint"
    assert_rows_equal(
        fhv_base_activity(create_df(spark, trips, schema)),
        [("B1", date(2020, 1, 1), 3, 2, 1, 2, 1)],
    )
