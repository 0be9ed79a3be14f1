from datetime import datetime, timedelta

from tests.support import assert_rows_equal, create_df_from_dicts
from tripmart.history.duplicates import near_duplicate_trips
from tripmart.history.versions import diff_extractions, trip_version_history
from tripmart.models.cleaning import CLEAN_TRIPS_SCHEMA
from tripmart.models.staging import conform_trips
from tripmart.schemas import YELLOW_TRIPS_SCHEMA

MIDNIGHT = datetime(2022, 1, 1)


def run(month):
    return datetime(2022, month, 3)


def make_trip_version(trip_id, month, tip=None):
    return {
        "vendor_id": trip_id,
        "extracted_at": run(month),
        "tip_amount": tip,
        "_source_url": "january.csv",
    }


def test_near_duplicates_include_non_adjacent_pairs_across_midnight(spark):
    def pickup_at(seconds):
        return MIDNIGHT + timedelta(seconds=seconds)

    base_trip = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "total_amount": 9.5,
    }
    trips = [
        base_trip | {"tpep_pickup_datetime": pickup_at(seconds)}
        for seconds in (-4, -4, 1, 6, 11.000001)
    ]
    pairs_df = near_duplicate_trips(
        conform_trips(create_df_from_dicts(spark, trips, YELLOW_TRIPS_SCHEMA), "yellow")
    )
    assert_rows_equal(
        pairs_df.select("earlier_pickup", "later_pickup", "earlier_rows"),
        [
            (pickup_at(-4), pickup_at(1), 2),
            (pickup_at(-4), pickup_at(6), 2),
            (pickup_at(1), pickup_at(6), 1),
            (pickup_at(6), pickup_at(11.000001), 1),
        ],
    )


def test_diff_extractions_compares_distinct_rows_per_trip(spark):
    duplicated_id, changed_id, removed_id, added_id = range(4)
    first_batch = [
        make_trip_version(duplicated_id, 2),
        make_trip_version(changed_id, 2),
        make_trip_version(removed_id, 2),
    ]
    second_batch = [
        *[make_trip_version(duplicated_id, 3)] * 2,
        make_trip_version(changed_id, 3),
        make_trip_version(changed_id, 3, 1.0),
        make_trip_version(added_id, 3),
    ]
    assert_rows_equal(
        diff_extractions(
            create_df_from_dicts(spark, first_batch + second_batch, CLEAN_TRIPS_SCHEMA)
        ).drop("_source_url"),
        [(run(2), None, 3, 3, 0, 0, 0), (run(3), run(2), 5, 1, 1, 1, 1)],
    )


def test_reverted_correction_creates_third_version(spark):
    tips = [(2, None), (3, None), (5, 1.0), (5, None), (6, None)]
    history_df = trip_version_history(
        create_df_from_dicts(
            spark, [make_trip_version(1, *tip) for tip in tips], CLEAN_TRIPS_SCHEMA
        )
    )
    assert_rows_equal(
        history_df.select("version_no", "tip_amount", "valid_from", "valid_to"),
        [(1, None, run(2), run(5)), (2, 1.0, run(5), run(6)), (3, None, run(6), None)],
    )
