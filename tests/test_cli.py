import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.monthly_files import (
    GREEN_HEADER,
    YELLOW_HEADER,
    truncate_file,
    make_trip_line,
    write_csv,
)
from tripmart.cli import main


@pytest.fixture
def tripmart(spark, warehouse):
    return lambda *args: main(["--warehouse", warehouse.name, *map(str, args)], spark)


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    write_csv(
        source_dir / "yellow_tripdata_2019-01.csv.gz",
        YELLOW_HEADER,
        make_trip_line("2019-01-05 10:00:00"),
    )
    write_csv(
        source_dir / "green_tripdata_2019-02.csv.gz",
        GREEN_HEADER,
        make_trip_line("2019-02-05 10:00:00", -2.5),
    )
    return source_dir


DATE_RANGE_ARGS = ("--start", "2019-01-01", "--end", "2019-03-01")


@pytest.mark.parametrize(
    "arguments",
    [
        ["load-file", "trips.csv"],
        ["run-window", "--source", "files", "--start", "2019-01-01"],
        [
            "run-window",
            "--source",
            "files",
            "--start",
            "2019-01-01",
            "--end",
            "1 March",
        ],
        ["query", "no_such_query", "--data", "tables"],
    ],
)
def test_rejects_missing_or_invalid_arguments(tripmart, arguments):
    with pytest.raises(SystemExit, match="2"):
        tripmart(*arguments)


def test_load_commands_report_loaded_rows(tripmart, warehouse, source, capsys):
    path = source / "yellow_tripdata_2019-01.csv.gz"
    tripmart("load-file", path, "trips")
    tripmart(
        "load-database",
        path,
        "trips",
        "--url",
        f"jdbc:derby:memory:{warehouse.name};create=true",
    )
    stdout = capsys.readouterr().out
    assert stdout.count("Loaded 1 rows") == 2 and "2019-01-05 10:00:00" in stdout


def test_builds_reporting_view_from_source_files(tripmart, source, tmp_path, capsys):
    zones = write_csv(
        tmp_path / "zones.csv",
        "LocationID,Borough,Zone,service_zone",
        "1,North,Quay,",
        "2,North,Hill,",
    )
    payments = write_csv(
        tmp_path / "payments.csv", "payment_type_id,payment_type_name", "1,card"
    )
    assert tripmart("--strict", "load-lookups", zones, payments) == 0
    backfill_args = (
        "backfill-files",
        "--source",
        source,
        "--landing",
        os.path.relpath(tmp_path / "landing"),
        *DATE_RANGE_ARGS,
    )
    tripmart(*backfill_args)
    tripmart(*backfill_args, "--reload")
    assert tripmart("--strict", "build-star") == 0
    tripmart(
        "sql",
        "SELECT sum(revenue_monthly_total_amount) FROM monthly_revenue_per_location",
    )
    assert "7.500000000" in capsys.readouterr().out


def test_failed_check_exits_nonzero_only_in_strict_mode(tripmart, warehouse, source):
    assert tripmart("--strict", "run-window", "--source", source, *DATE_RANGE_ARGS) == 0
    tripmart(
        "ingest-files", "--source", source, "--taxi-types", "green", *DATE_RANGE_ARGS
    )
    assert (
        tripmart(
            "--strict", "refresh", "--start", "2019-01-01", "--end", "2019-02-05 09:00"
        )
        == 0
    )
    assert tripmart("catch-up", *DATE_RANGE_ARGS) == 0
    assert tripmart("--strict", "check") == 1
    tripmart("publish")
    assert warehouse.table("published_days").read().count() == 2
    tripmart("quarantine")
    assert warehouse.table("invalid_trips").read().first().reason == "negative_amount"


def test_query_accepts_parameters_and_writes_output(
    spark, tripmart, awkward_data, tmp_path
):
    query_args = ("query", "preview_trips", "--parameters", '{"count": 7}')
    tripmart(*query_args, "--data", awkward_data, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


def test_source_tables_are_copied_to_raw_tables(tripmart, warehouse, awkward_data):
    tripmart(
        "backfill-tables",
        "--data",
        awkward_data,
        "--start",
        "2019-01-01",
        "--end",
        "2019-12-31",
    )
    table = warehouse.table("green_taxi_partitioned")
    backfilled_count = table.read().count()
    tripmart("load-years", "--data", awkward_data, 2019)
    assert table.read().count() == 2 * backfilled_count > 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("lines", "streamed_trips"),
        ("staging", "staged_trips"),
        ("daily-report", "daily_trips_report"),
        ("zone-revenue", "live_zone_revenue"),
        ("demand-windows", "demand_windows"),
        ("base-sessions", "base_sessions"),
        ("quality", "fetch_checks"),
    ],
)
def test_streaming_job_populates_target_table(
    tripmart, warehouse, awkward_data, tmp_path, job, table
):
    for file in Path(awkward_data).iterdir():
        (tmp_path / file.name).mkdir()
        shutil.copy(file, tmp_path / file.name)
    tripmart("stream", job, "--data", tmp_path, "--checkpoint", tmp_path / "checkpoint")
    assert not warehouse.table(table).read().isEmpty()


@pytest.mark.parametrize(
    ("window", "staged"),
    [((), 2), (("--start", "2020-01-01"), 1), (("--end", "2010-01-01"), 0)],
)
def test_stream_filters_by_date_only_when_bounds_are_set(
    tripmart, warehouse, tmp_path, window, staged
):
    (tmp_path / "ingested_trips.parquet").mkdir()
    trips = pa.table(
        {"tpep_pickup_datetime": ["2012-01-05 10:00:00", "2027-01-05 10:00:00"]}
    )
    pq.write_table(trips, tmp_path / "ingested_trips.parquet/first.parquet")
    tripmart(
        "stream",
        "staging",
        "--data",
        tmp_path,
        "--checkpoint",
        tmp_path / "checkpoint",
        *window,
    )
    assert warehouse.table("staged_trips").read().count() == staged


def test_individual_steps_support_compaction_full_refresh_and_rebuild(
    tripmart, warehouse, source
):
    raw_table = warehouse.table("ingested_trips")
    report_table = warehouse.table("daily_trips_report")
    for _ in range(2):
        tripmart("ingest-files", "--source", source, *DATE_RANGE_ARGS)
    tripmart("compact", "ingested_trips")
    assert (raw_table.read().count(), len(raw_table.read().inputFiles())) == (2, 1)
    tripmart(
        "ingest-files",
        "--source",
        source,
        *DATE_RANGE_ARGS,
        "--full-refresh",
        "--quoted",
    )
    assert raw_table.read().count() == 1
    tripmart("rebuild", "staging", *DATE_RANGE_ARGS, "--full-refresh")
    assert not report_table.exists()
    tripmart("rebuild", "staging", *DATE_RANGE_ARGS, "--downstream")
    assert report_table.read().count() == 1


def test_failed_month_exits_nonzero_without_blocking_other_months(
    tripmart, warehouse, source, tmp_path
):
    truncate_file(source / "green_tripdata_2019-02.csv.gz")
    assert (
        tripmart(
            "--strict",
            "sync-files",
            "--source",
            source,
            "--landing",
            tmp_path / "landing",
        )
        == 1
    )
    assert warehouse.table("published_trips").read().count() == 1
