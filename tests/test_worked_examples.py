"""Test analytics and data quality queries on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.awkward import lookup_tables, write_tables
from tests.support import INF, NAN, assert_rows_equal, collect_rows
from tripmart.analytics import queries as analytics
from tripmart.quality import queries as quality

MONDAY = datetime(2019, 1, 7, 10)
JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)


def trip(
    origin=1,
    destination=2,
    pickup=MONDAY,
    seconds=600,
    vendor=1,
    total=10.0,
    **overrides,
):
    """Build a trip row compatible with the yellow and green schemas. The zone lookup contains IDs 1 to 7."""
    dropoff = (
        None
        if pickup is None or seconds is None
        else pickup + timedelta(seconds=seconds)
    )
    event_times = {"pickup": pickup, "dropoff": dropoff}
    timestamps = {
        f"{prefix}pep_{event}_datetime": ts
        for prefix in "tl"
        for event, ts in event_times.items()
    }
    route = {"pulocationid": origin, "dolocationid": destination}
    return {"vendorid": vendor, "total_amount": total} | route | timestamps | overrides


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, yellow=(), green=(), **tables):
        trips = {"yellow_tripdata": list(yellow), "green_tripdata": list(green)}
        return query(
            spark, write_tables(tmp_path, **lookup_tables(), **trips, **tables)
        )

    return run_query


def test_reconciliation_counts_dropped_trips_by_first_matching_reason(run):
    yellow = [
        trip(),
        trip(None, vendor=None, total=1.0000000005),
        trip(99, None, total=-3.0),
        trip(1, 99, total=NAN),
    ]
    assert_rows_equal(
        run(quality.reconcile_fact_rows, yellow, [trip(pickup=None)] * 2),
        [
            ("yellow", JANUARY, 4, 1, 1, 1, 1, Decimal("-1.999999999")),
            ("green", None, 2, 0, 0, 0, 2, 0),
        ],
    )


def test_fare_reconciliation_flags_differences_of_at_least_one_cent(run):
    totals = (10.01, 10.009999999, 9.5, None, INF)
    yellow = [
        trip(total=total, fare_amount=9.7, extra=0.3, tip_amount=NAN)
        for total in totals
    ]
    green = [
        trip(
            vendor=None,
            pickup=None,
            fare_amount=7.0,
            ehail_fee=1.0,
            congestion_surcharge=2.0,
        )
    ]
    assert_rows_equal(
        run(quality.reconcile_fare_components, yellow, green),
        [
            ("yellow", 1, JANUARY, 3, 2, Decimal("-0.49")),
            ("green", None, None, 1, 0, 0),
        ],
    )


def test_each_charge_matches_at_most_one_refund(run):
    yellow = [
        trip(vendor=None, total=total)
        for total in (-5.0, -5.0, 5.0, -7.0, 7.0, 7.0, 8.0, -0.0, -INF, NAN)
    ]
    matched = run(
        quality.match_refunds, yellow, [trip(vendor=None, total=-8.0), trip(total=8.0)]
    )
    assert_rows_equal(
        matched.select("service_type", "vendor_id", *matched.columns[-4:]),
        [
            ("yellow", None, 5.0, 2, 1, 1),
            ("yellow", None, 7.0, 1, 2, 0),
            ("green", None, 8.0, 1, 0, 1),
        ],
    )


def test_column_profile_distinguishes_null_from_nan_and_empty_string(run):
    values = zip(
        (0.0, -0.0, NAN, NAN, INF, 3.0, None),
        ("", "N", "N ", "n", "N", None, None),
        strict=True,
    )
    yellow = [
        trip(total=total, store_and_fwd_flag=flag, seconds=(flag == "") / 1e6)
        for total, flag in values
    ]
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(run(quality.profile_trip_columns, yellow))
    }
    assert len(profile) == 38
    assert profile["yellow_tripdata", "total_amount"] == (7, 1, 4, 0.0, 3.0, 1.0)
    assert profile["yellow_tripdata", "store_and_fwd_flag"] == (
        7,
        2,
        4,
        None,
        None,
        None,
    )
    assert profile["yellow_tripdata", "tpep_dropoff_datetime"] == (
        7,
        0,
        2,
        None,
        None,
        None,
    )
    assert profile["yellow_tripdata", "extra"] == (7, 7, 0, None, None, None)
    assert profile["green_tripdata", "vendorid"] == (0, 0, 0, None, None, None)


def test_volume_at_half_or_double_baseline_is_not_anomalous(run):
    # Tuesday to Friday have 4, 0, 6 and 6 trips per day in January's first four weeks, so the baseline is 4.
    volumes = {
        7 * week + weekday: count
        for week, count in enumerate((4, 0, 6, 6))
        for weekday in range(4)
    }
    volumes |= {28: 2, 29: 1, 30: 8, 31: 9, -1: 5}
    days = [day for day, count in volumes.items() for _ in range(count)]
    yellow = [trip(pickup=datetime(2019, 1, 1) + timedelta(day)) for day in days]
    days = {
        row[:2]: row[2:]
        for row in collect_rows(
            run(quality.daily_volume_anomalies, [*yellow, trip(pickup=None)])
        )
    }
    assert len(days) == 2 * 731 and days["green", date(2020, 12, 31)] == (
        0,
        0.0,
        "missing",
    )
    assert [
        days["yellow", JANUARY + timedelta(day)] for day in (0, 7, 27, 28, 29, 30, 31)
    ] == [
        (4, None, "normal"),
        (0, None, "missing"),
        (0, None, "missing"),
        (2, 4.0, "normal"),
        (1, 4.0, "low"),
        (8, 4.0, "normal"),
        (9, 4.0, "high"),
    ]


def test_trip_keys_are_checked_per_extraction_run(run):
    first_run = datetime(2022, 2, 1)
    second_run = datetime(2022, 3, 1)
    row = {
        "tpep_pickup_datetime": "2022-01-05 10:00:00",
        "tpep_dropoff_datetime": "2022-01-05 10:10:00",
    }
    row |= dict.fromkeys(
        (
            "vendor_id",
            "pu_location_id",
            "do_location_id",
            "fare_amount",
            "total_amount",
        ),
        1.0,
    )
    overrides = [
        {},
        {},
        {"vendor_id": None},
        {"total_amount": 2.0, "fare_amount": None},
    ]
    overrides.append({"tpep_pickup_datetime": "soon"})
    rows = [
        *(row | override | {"extracted_at": first_run} for override in overrides),
        row | {"extracted_at": second_run},
    ]
    assert_rows_equal(
        run(quality.check_trip_keys, ingested_trips=rows),
        [
            (first_run, "pickup_only", 4, 0, 1, 3, False),
            (first_run, "staging", 4, 1, 1, 1, False),
            (first_run, "composite", 4, 1, 1, 2, False),
            *(
                (second_run, key, 1, 0, 0, 0, True)
                for key in ("pickup_only", "staging", "composite")
            ),
        ],
    )


def test_invalid_pickup_and_dropoff_locations_are_counted_separately(run):
    fhv = [
        {"pulocationid": "7.0", "dolocationid": "8.0"},
        {"pulocationid": "1.5", "dolocationid": " 8"},
    ]
    assert_rows_equal(
        run(
            quality.check_location_references,
            [trip(), trip(99, 99, vendor=None), trip(99)],
            [trip(1, None)],
            fhv_tripdata=fhv,
        ),
        [
            ("yellow", "pickup", 99, 2),
            ("yellow", "dropoff", 99, 1),
            ("green", "dropoff", None, 1),
            ("fhv", "pickup", None, 1),
            ("fhv", "dropoff", 8, 2),
        ],
    )


def test_top_zones_breaks_revenue_ties_by_lowest_zone_id(run):
    totals = {1: 30.0, 2: 30.0, 3: 5.0, 4: 5.0, 5: 10.0, 6: 20.0, 7: None}
    yellow = [
        *(trip(zone, total=total) for zone, total in totals.items()),
        trip(pickup=None),
    ]
    top_zones = run(
        analytics.top_zones_by_month, yellow, [trip(1, total=-2.0), trip(2, total=2.0)]
    )
    assert_rows_equal(
        top_zones.drop("pickup_zone"),
        [
            (JANUARY, "yellow", 1, 1, 30, 0.3),
            (JANUARY, "yellow", 2, 2, 30, 0.3),
            (JANUARY, "yellow", 3, 6, 20, 0.2),
            (JANUARY, "yellow", 4, 5, 10, 0.1),
            (JANUARY, "yellow", 5, 3, 5, 0.05),
            (JANUARY, "green", 1, 2, 2, None),
            (JANUARY, "green", 2, 1, -2, None),
        ],
    )


def test_rollup_depth_distinguishes_null_borough_from_subtotal(run):
    yellow = [
        trip(1, tip_amount=0.1),
        trip(2, total=-4.0, tip_amount=0.2),
        trip(4, total=NAN),
    ]
    yellow += [trip(99), trip(vendor=None)]
    assert_rows_equal(
        run(analytics.revenue_rollup, yellow),
        [
            (0, None, None, None, 3, 6, Decimal("0.3")),
            (1, "yellow", None, None, 3, 6, Decimal("0.3")),
            (2, "yellow", "North", None, 2, 6, Decimal("0.3")),
            (2, "yellow", None, None, 1, None, None),
            (3, "yellow", "North", 1, 1, 10, Decimal("0.1")),
            (3, "yellow", "North", 2, 1, -4, Decimal("0.2")),
            (3, "yellow", None, 4, 1, None, None),
        ],
    )


def test_zone_flows_average_positive_whole_seconds_and_count_reverse_trips(run):
    yellow = [trip(seconds=seconds) for seconds in (10.9, 21, 0.9, -60, None)]
    assert_rows_equal(
        run(
            analytics.zone_pair_flows,
            yellow,
            [trip(2, 1, seconds=0), trip(5, 5), trip(5, 4), trip(5, 99)],
        ),
        [
            (1, 2, "Quay", "Quay", 5, 15.5, 1, 4),
            (2, 1, "Quay", "Quay", 1, None, 5, -4),
            (5, 5, None, None, 1, 600.0, 1, 0),
            (5, 4, None, "null", 1, 600.0, 0, 1),
        ],
    )


def test_peak_hour_breaks_ties_by_earliest_weekday_then_hour(run):
    sunday = datetime(2041, 1, 6)
    tuesday = datetime(2019, 1, 8, 23, 59, 59)
    yellow = [
        trip(pickup=ts) for ts in (MONDAY, tuesday, tuesday, sunday, sunday, None)
    ]
    assert_rows_equal(
        run(
            analytics.hourly_demand_profile,
            yellow,
            [trip(2), trip(2, pickup=MONDAY.replace(hour=9))],
        ),
        [
            (1, 1, 10, 1, 0.2, False),
            (1, 2, 23, 2, 0.4, True),
            (1, 7, 0, 2, 0.4, False),
            (2, 1, 9, 1, 0.5, True),
            (2, 1, 10, 1, 0.5, False),
        ],
    )


def test_service_share_requires_valid_pickup_and_ignores_dropoff(run):
    yellow = [
        trip(1, 99),
        trip(1, None),
        trip(vendor=None),
        trip(pickup=None),
        trip(99),
    ]
    pickups = [("1.0", "2019-01-31 23:59:59"), ("2", "2019-02-01 00:00:00")]
    pickups += [("2", "2019-02-30 00:00:00"), ("n/a", str(MONDAY))]
    fhv = [{"pulocationid": zone, "pickup_datetime": ts} for zone, ts in pickups]
    assert_rows_equal(
        run(
            analytics.service_share_by_zone, yellow, [trip(), trip(5)], fhv_tripdata=fhv
        ),
        [
            (JANUARY, 1, "Quay", 2, 1, 1, 0.25),
            (JANUARY, 5, None, 0, 1, 0, 0.0),
            (FEBRUARY, 2, "Quay", 0, 0, 1, 1.0),
        ],
    )


def test_heavy_routes_includes_route_at_exact_share_threshold(run):
    green = [
        trip(99, 1, vendor=None),
        trip(99, 1),
        trip(2, 1),
        trip(None, 1),
        trip(1, None),
    ]
    assert_rows_equal(
        run(analytics.approx_heavy_routes, [trip()] * 1_997, green),
        [(1, 2, 1_997, 2_000), (99, 1, 2, 2_000)],
    )
