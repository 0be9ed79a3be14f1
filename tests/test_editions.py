"""Tests for failed, interrupted and corrected monthly file loads. All trips and file corruption are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.monthly_files import YELLOW_HEADER, truncate_file, make_trip_line, write_csv
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_input_files,
    collect_rows,
    crash_on_call,
)
from tripmart.plans import editions
from tripmart.plans.backfill import FileBackfill
from tripmart.plans.raw_tables import get_or_create_raw_table
from tripmart.plans.republished import PublishedTrips
from tripmart.sources.monthly import list_monthly_files


@pytest.fixture
def publish(tmp_path):
    def write_monthly_file(month, *trips):
        """Write a 2019 source file. Each trip is a ``("MM-DD", total_amount)`` tuple or a raw CSV line."""
        lines = [
            (
                trip
                if isinstance(trip, str)
                else make_trip_line(f"2019-{trip[0]} 10:00:00", trip[1])
            )
            for trip in trips
        ]
        return write_csv(
            tmp_path / f"source/yellow_tripdata_2019-{month:02d}.csv.gz",
            YELLOW_HEADER,
            *lines,
        )

    return write_monthly_file


@pytest.fixture
def backfill(warehouse, tmp_path):
    return FileBackfill(warehouse, str(tmp_path / "landing"))


@pytest.fixture
def run(spark, backfill, tmp_path):
    def run_backfill(start_month, end_month, job=backfill, **kwargs):
        listing = list_monthly_files(spark, str(tmp_path / "source"))
        return list(
            job.run(
                listing,
                date(2019, start_month, 1),
                date(2019, end_month, 1),
                ["yellow"],
                **kwargs,
            ).values()
        )

    return run_backfill


def totals(warehouse):
    return sorted(
        total
        for (total,) in collect_rows(
            get_or_create_raw_table(warehouse, "yellow").read().select("total_amount")
        )
    )


def test_load_and_reload_preserve_rows_from_adjacent_month_files(
    warehouse, backfill, publish, run
):
    publish(1, ("01-31", 1), ("02-01", 2), "cut")
    publish(2, ("01-31", 3), ("02-01", 4), ("03-01", 5))
    run(1, 1)
    assert totals(warehouse) == [1]
    run(2, 2)
    assert totals(warehouse) == [1, 2, 3, 4]
    assert run(1, 1, reload=True)[0].loaded_in_run == 3
    assert totals(warehouse) == [1, 2, 3, 4]
    assert backfill.rejects("yellow").read().count() == 1


def test_corrected_file_replaces_its_rows_without_rewriting_other_partitions(
    warehouse, backfill, publish, run
):
    publish(1, ("01-05", 10), ("01-06", 20), "cut")
    publish(2, ("01-05", 30), ("02-07", 40), "cut too")
    run(1, 2)
    february_files = {
        file
        for file in get_input_files(get_or_create_raw_table(warehouse, "yellow"))
        if "2019-02-07" in file
    }
    publish(1, ("01-05", 11))
    publish(2, ("01-05", 30), ("02-07", 40), "cut too")
    assert [load.loaded_in_run for load in run(1, 2)] == [2, 1]
    assert totals(warehouse) == [11, 30, 40]
    assert february_files and february_files < get_input_files(
        get_or_create_raw_table(warehouse, "yellow")
    )
    assert_rows_equal(
        backfill.rejects("yellow").read().select("line_text"), [("cut too",)]
    )


def test_truncated_gzip_failure_is_isolated_and_retried(
    warehouse, backfill, publish, run, monkeypatch
):
    publish(1, ("01-05", 1))
    truncate_file(publish(2, "cut", *(("02-05", total) for total in range(50_000))))
    loads = run(1, 3)
    assert [load.status for load in loads] == [
        "loaded",
        "failed",
        "missing",
    ] and "end of input" in loads[1].cause
    assert totals(warehouse) == [1] and backfill.rejects("yellow").read().isEmpty()

    publish(2, ("02-05", 2), "cut")
    run(1, 3)
    assert_rows_equal(
        backfill.outcomes(["yellow"]).drop("taxi_type", "file_month"),
        [
            ("loaded", "loaded", 1, 0, Decimal(1)),
            ("failed", "loaded", 1, 1, Decimal(2)),
            ("missing", "missing", 0, 0, None),
        ],
    )
    tables = (
        get_or_create_raw_table(warehouse, "yellow"),
        backfill.rejects("yellow"),
        warehouse.table("file_loads"),
    )
    files_before = get_input_files(*tables)
    crash_on_call(monkeypatch, editions, "inspect_csv", 1)
    run(1, 3)
    assert get_input_files(*tables) == files_before


def test_batched_backfill_recovers_from_crash_before_saving_load_log(
    warehouse, backfill, publish, run, monkeypatch
):
    for month in (1, 2):
        publish(month, ("01-05", month), "cut")
    batched_backfill = FileBackfill(warehouse, backfill.landing_root, step_bytes=1)
    crash_on_call(monkeypatch, editions.LoadLog, "save", 4)
    with pytest.raises(SimulatedCrash):
        run(1, 2, batched_backfill)
    assert [load.loaded_in_run for load in run(1, 2, batched_backfill)] == [1, 2]
    assert (
        totals(warehouse) == [1, 2] and backfill.rejects("yellow").read().count() == 2
    )


def test_sync_applies_source_file_changes_idempotently(warehouse, publish, tmp_path):
    published = PublishedTrips(warehouse)
    sync_dirs = (str(tmp_path / "source"), str(tmp_path / "landing"))
    publish(1, ("01-05", 10), ("01-06", 20), ("13-01", 5))
    publish(2, ("01-05", 30), "cut")
    published.sync(*sync_dirs)
    publish(1, ("01-05", 11), ("01-05", 11), ("13-01", 5))
    published.sync(*sync_dirs)
    files_before = get_input_files(published.trips, published.rejects)
    published.sync(*sync_dirs)
    assert get_input_files(published.trips, published.rejects) == files_before
    assert_rows_equal(
        published.rows_per_file_and_day().drop("taxi_type"),
        [
            ("2019-01", date(2019, 1, 5), 2, Decimal(22), 2),
            ("2019-01", None, 1, None, 2),
            ("2019-02", date(2019, 1, 5), 1, Decimal(30), 1),
            ("2019-02", None, 1, None, 1),
        ],
    )
