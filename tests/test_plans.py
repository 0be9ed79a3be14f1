import logging
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.monthly_files import GREEN_HEADER, YELLOW_HEADER, make_trip_line, write_csv
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    run_sql_definition,
    get_input_files,
    create_df,
    create_df_from_dicts,
    collect_rows,
    crash_on_call,
)
from tripmart.models.cleaning import CLEAN_TRIPS_SCHEMA, stage_trips
from tripmart.models.reports import daily_trips_report
from tripmart.models.staging import cast_amounts_to_decimal
from tripmart.models.star import monthly_zone_revenue, read_star
from tripmart.periods import Period
from tripmart.plans import queries
from tripmart.plans.backfill import ResumableBackfill
from tripmart.plans.elt import Elt
from tripmart.plans.ingest import ingest_trips
from tripmart.plans.late_revenue import MonthlyRevenue
from tripmart.plans.raw_tables import load_years, get_or_create_raw_table
from tripmart.plans.star_schema import (
    build_from_files,
    build_star_schema,
    staging_table,
)
from tripmart.schemas import (
    INGESTED_TRIPS_SCHEMA,
    YELLOW_TRIPS_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
)
from tripmart.sinks.ledger import Ledger
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.sources.manifest import NoUsableSourceError
from tripmart.sources.monthly import list_monthly_files
from tripmart.sources.tables import SourceTables


def test_load_years_includes_last_day_and_appends_repeated_years(spark, warehouse):
    year_end = datetime(2019, 12, 31, 23, 59, 59, 999_999)
    trips = [
        {"tpep_pickup_datetime": pickup}
        for pickup in (year_end, datetime(2020, 1, 1), None)
    ]
    source_df = create_df_from_dicts(spark, trips, YELLOW_TRIPS_SCHEMA)
    load_years(warehouse, {"yellow": source_df}, [2019, 2019])
    assert_rows_equal(
        get_or_create_raw_table(warehouse, "yellow")
        .read()
        .select("tpep_pickup_datetime"),
        [(year_end,)] * 2,
    )


def test_build_from_files_produces_monthly_revenue(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    january_lines = [
        make_trip_line("2019-01-31 23:00:00"),
        make_trip_line("2019-02-01 00:00:00"),
        make_trip_line("2018-12-31 23:59:59"),
    ]
    # The line without commas simulates a malformed record.
    write_csv(
        source_dir / "yellow_tripdata_2019-01.csv.gz",
        YELLOW_HEADER,
        *january_lines,
        january_lines[0],
        "cut",
    )
    reversed_column_lines = [
        ",".join(line.split(",")[::-1])
        for line in (YELLOW_HEADER, make_trip_line("2019-02-02 00:00:00", 0.5))
    ]
    write_csv(source_dir / "yellow_tripdata_2019-03.csv.gz", *reversed_column_lines)
    write_csv(
        source_dir / "yellow_tripdata_2019-04.csv.gz", YELLOW_HEADER, january_lines[0]
    )

    zones_df = create_df(
        spark,
        [(1, "North", "Quay", None), (2, "North", "Hill", None)],
        ZONE_LOOKUP_SCHEMA,
    )
    listing = list_monthly_files(spark, str(source_dir))
    star_schema = build_from_files(
        warehouse,
        listing,
        str(tmp_path / "landing"),
        "2019-01-01",
        "2019-03-01",
        zones_df,
    )
    assert_rows_equal(
        star_schema.report(),
        [
            (date(2019, 1, 1), "yellow", 1, "Quay", Decimal(20), 2),
            (date(2019, 2, 1), "yellow", 1, "Quay", Decimal("10.5"), 2),
        ],
    )
    assert_rows_equal(
        warehouse.table("yellow_taxi_rejected").read().drop("month"),
        [
            (
                date(2019, 1, 1),
                f"{source_dir}/yellow_tripdata_2019-01.csv.gz",
                "field_count",
                None,
                "cut",
            )
        ],
    )


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch
):
    trips = [
        {"tpep_pickup_datetime": datetime(2019, month, 9)} for month in (1, 1, 2, 3, 5)
    ]
    source_df = create_df_from_dicts(spark, trips, YELLOW_TRIPS_SCHEMA)
    backfill = ResumableBackfill(warehouse, {"yellow": source_df}, months_per_step=2)
    table = get_or_create_raw_table(warehouse, "yellow")
    crash_on_call(monkeypatch, Ledger, "record", 2)
    with pytest.raises(SimulatedCrash):
        backfill.run("2019-01-01", "2019-05-31")
    committed_files = set(
        table.read_window(Period.of_months("2019-01-01", "2019-02-01")).inputFiles()
    )

    backfill.run("2019-01-01", "2019-05-31")
    files_after_resume = set(table.read().inputFiles())
    backfill.run("2019-01-01", "2019-05-31")
    assert committed_files < files_after_resume == set(table.read().inputFiles())
    assert_rows_equal(table.read(), source_df)
    progress_df = (
        backfill.progress()
        .orderBy("load_month")
        .select("trip_count", "day_count", "finished_in_run")
    )
    assert collect_rows(progress_df) == [
        (2, 1, 1),
        (1, 1, 1),
        (1, 1, 2),
        (0, 0, 2),
        (1, 1, 2),
    ]


def test_star_schema_rebuild_is_idempotent_and_views_reflect_staging(
    spark, warehouse, awkward_data
):
    source = SourceTables(spark, awkward_data)
    initial_summary = collect_rows(
        build_star_schema(warehouse, source.taxis, source.zones, source.fhv).summary()
    )
    star_schema = build_star_schema(warehouse, source.taxis, source.zones, source.fhv)
    assert_rows_equal(star_schema.summary(), initial_summary)
    views = {
        table.name
        for table in spark.catalog.listTables(warehouse.name)
        if table.tableType == "VIEW"
    }
    assert views == {
        name for name, stored_as, *_ in initial_summary if stored_as == "view"
    }

    green_table = staging_table(warehouse, "green")
    green_table.replace(create_df(spark, [], green_table.read().schema))
    yellow_revenue = run_sql_definition(
        awkward_data,
        "monthly_zone_revenue",
        "FROM defined WHERE service_type = 'yellow'",
    )
    assert_rows_equal(star_schema.report(), yellow_revenue)


def test_late_batch_redelivery_is_idempotent(spark, warehouse, awkward_data):
    unrounded_df, locations_df = read_star(spark, awkward_data)
    fact_df = cast_amounts_to_decimal(unrounded_df)
    revenue = MonthlyRevenue(warehouse, locations_df)
    revenue.rebuild(fact_df.filter("vendor_id > 2"))
    for vendor in (1, 2, 1):
        revenue.add_late_trips(
            fact_df.filter(f"vendor_id = {vendor}"), f"vendor {vendor}"
        )
    assert_rows_equal(
        revenue.read().drop("late_trips"), monthly_zone_revenue(fact_df, locations_df)
    )


def test_applied_batch_ids_are_pruned_only_after_being_recorded(
    spark, warehouse, awkward_data, monkeypatch
):
    fact_df, locations_df = read_star(spark, awkward_data)
    revenue = MonthlyRevenue(warehouse, locations_df)
    crash_on_call(monkeypatch, Table, "append", 1)
    with pytest.raises(SimulatedCrash):
        revenue.add_late_trips(fact_df, "stopped")
    for batch_id in ("next", "stopped", "last"):
        revenue.add_late_trips(fact_df, batch_id)
    assert (
        sum(row.late_trips for row in revenue.read().collect()) == 3 * fact_df.count()
    )
    assert collect_rows(revenue.table.read().select("applied_batches").distinct()) == [
        (["last"],)
    ]


def test_ingestion_unions_csv_and_parquet_and_reports_missing_months(
    spark, warehouse, tmp_path
):
    write_csv(
        tmp_path / "yellow_tripdata_2022-01.csv.gz",
        "VendorID,tpep_pickup_datetime",
        "n/a, soon ",
        "2.0,",
    )
    pickup = datetime(2022, 3, 13, 2, 30)
    parquet_data = {
        "VendorID": [1],
        "tpep_pickup_datetime": [pickup],
        "Airport_fee": [1.25],
        "NewFee": [3],
    }
    pq.write_table(pa.table(parquet_data), tmp_path / "yellow_tripdata_2022-03.parquet")
    write_csv(
        tmp_path / "green_tripdata_2022-02.csv",
        GREEN_HEADER,
        make_trip_line("2022-02-01 10:00:00"),
    )

    raw_table = Elt(warehouse).raw
    listing = list_monthly_files(spark, str(tmp_path))
    ingestion = ingest_trips(raw_table, listing, "2022-01-31", "2022-03-01")
    assert ingestion.missing_months == [("yellow", date(2022, 2, 1))]
    assert raw_table.read().columns == [*INGESTED_TRIPS_SCHEMA.names, "new_fee"]
    january_path, march_path = (file.path for file in ingestion.files)
    assert_rows_equal(
        raw_table.read().select(
            "vendor_id", "tpep_pickup_datetime", "airport_fee", "new_fee", "_source_url"
        ),
        [
            (None, " soon ", None, None, january_path),
            (2.0, None, None, None, january_path),
            (1.0, "2022-03-13 02:30:00", 1.25, "3", march_path),
        ],
    )
    assert raw_table.read().select("extracted_at", "taxi_type").distinct().count() == 1

    with pytest.raises(NoUsableSourceError):
        ingest_trips(raw_table, listing, "2021-01-01", "2021-12-31", full_refresh=True)
    assert raw_table.read().count() == 3


def test_rerun_duplicates_raw_rows_but_leaves_report_unchanged(
    spark, warehouse, tmp_path
):
    totals = {
        "2022-01-05 10:00:00": 10.0,
        "2022-01-05 11:00:00": -10.0,
        "2022-01-20 00:00:00": 10.0,
    }
    lines = [make_trip_line(pickup, total) for pickup, total in totals.items()]
    write_csv(tmp_path / "yellow_tripdata_2022-01.csv", YELLOW_HEADER, *lines)
    elt = Elt(warehouse)
    listing = list_monthly_files(spark, str(tmp_path))
    for full_refresh, expected_raw_count in ((False, 3), (False, 6), (True, 3)):
        run = elt.run(listing, "2022-01-01", "2022-01-20", full_refresh=full_refresh)
        assert elt.raw.read().count() == expected_raw_count
        assert_rows_equal(
            elt.report.read().select("trip_date", "trip_count", "total_fare"),
            [(date(2022, 1, 5), 2, 16.0)],
        )
        assert len(run.checks) == 11
        assert [result.check_name for result in run.checks if not result.passed] == [
            "non_negative_total_amount"
        ]
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        elt.run(listing, "01/01/2022", "2022-01-20")


def test_refresh_removes_stale_groups_after_corrections(spark, warehouse):
    def make_extraction(month, payment_type):
        base_trip = {
            "payment_type": payment_type,
            "extracted_at": datetime(2022, month, 1),
            "taxi_type": "yellow",
        }
        return [
            base_trip | {"tpep_pickup_datetime": f"2022-01-{day} 10:00:00"}
            for day in (10, 11)
        ]

    Elt(
        warehouse,
        raw_rows=create_df_from_dicts(
            spark, make_extraction(2, 1.0), INGESTED_TRIPS_SCHEMA
        ),
    ).rebuild(Period.of_year(2022))
    elt = Elt(
        warehouse,
        raw_rows=create_df_from_dicts(
            spark,
            make_extraction(2, 1.0) + make_extraction(3, 2.0),
            INGESTED_TRIPS_SCHEMA,
        ),
    )
    elt.refresh(Period.of("2022-01-10 11:00", "2022-01-11 11:00"))
    groups_df = elt.report.read().select("trip_date", "payment_type_name")
    assert_rows_equal(groups_df, [(date(2022, 1, 10), "1"), (date(2022, 1, 11), "2")])


@pytest.mark.parametrize(
    ("grain", "start", "end"),
    [("month", "2022-01-01", "2022-04-01"), ("day", "2022-01-31", "2022-02-03")],
)
def test_catch_up_resumes_from_failed_window(
    spark, warehouse, awkward_data, monkeypatch, grain, start, end
):
    raw_df = SourceTables(spark, awkward_data).ingested
    elt = Elt(warehouse, grain)
    elt.raw.append(raw_df)
    crash_on_call(monkeypatch, Elt, "refresh_report", 2)
    with pytest.raises(SimulatedCrash):
        elt.catch_up(start, end)
    assert elt.catch_up(start, end)
    assert not elt.catch_up(start, end)

    staged_df = stage_trips(raw_df, Period.of(start, end))
    assert_rows_equal(elt.staging.read(), staged_df)
    assert_rows_equal(elt.report.read(), daily_trips_report(staged_df))
    progress = elt.progress().orderBy("window_start").collect()
    assert [window.finished_in_run for window in progress] == [1, 2, 2]
    assert all(window.staged_rows == window.reported_trips for window in progress)


def test_refresh_prunes_raw_partitions_outside_window(spark, tmp_path):
    elt = Elt(Warehouse(spark, "pruned_refresh", str(tmp_path)))
    trips = [{"lpep_pickup_datetime": f"2022-0{month}-10 10:00:00"} for month in (1, 2)]
    elt.raw.append(create_df_from_dicts(spark, trips, INGESTED_TRIPS_SCHEMA))
    elt.raw.append(
        create_df(spark, [("2022-01-11 10:00:00",)], "pickup_datetime string")
    )
    [february_path] = tmp_path.glob("ingested_trips/pickup_month=2022-02-01/*.parquet")
    february_path.write_text("made-up damage that would fail any read")
    elt.refresh(Period.of("2022-01-01", "2022-02-01"))
    assert elt.staging.read().count() == 2


def test_overlapping_loads_deduplicate_by_fingerprint(spark, data_dir):
    stored_rows = collect_rows(queries.load_new_by_fingerprint(spark, data_dir))
    assert_rows_equal(
        [row[:-1] for row in stored_rows],
        run_sql_definition(data_dir, "distinct_trips_by_load"),
    )
    assert len(
        {row[-1] for row in stored_rows if re.fullmatch("[0-9a-f]{32}", row[-1])}
    ) == len(stored_rows)


def test_quoted_and_unquoted_csv_produce_same_report(spark, tmp_path):
    lines = [
        YELLOW_HEADER,
        make_trip_line("2022-01-05 10:00:00"),
        make_trip_line("2022-01-06 10:00:00", 12.5, 2),
    ]
    reports = []
    for quote in ("", '"'):
        source_dir = tmp_path / f"quotes{len(quote)}"
        elt = Elt(Warehouse.scratch(spark))
        csv_lines = [
            ",".join(f"{quote}{field}{quote}" for field in line.split(","))
            for line in lines
        ]
        write_csv(source_dir / "yellow_tripdata_2022-01.csv", *csv_lines)
        elt.run(
            list_monthly_files(spark, str(source_dir)),
            "2022-01-01",
            "2022-01-31",
            quoted_csv=bool(quote),
        )
        reports.append(collect_rows(elt.report.read()))
    assert len(reports[0]) == 2
    assert_rows_equal(*reports)


def test_refresh_reports_quality_failures_outside_window(spark, warehouse):
    elt = Elt(
        warehouse, raw_rows=create_df_from_dicts(spark, [], INGESTED_TRIPS_SCHEMA)
    )
    refund = {
        "pickup_datetime": datetime(2021, 6, 1),
        "total_amount": -1.0,
        "tip_amount": -1.0,
    }
    invalid_trips = [{"total_amount": 1.0}, refund]
    elt.staging.replace(create_df_from_dicts(spark, invalid_trips, CLEAN_TRIPS_SCHEMA))
    elt.refresh_report(Period.of_year(2021))
    failed_checks = [
        result.check_name
        for result in elt.refresh(Period.of_year(2022))
        if not result.passed
    ]
    assert failed_checks == [
        "pickup_datetime_not_null",
        "non_negative_total_amount",
        "total_tips_non_negative",
    ]


@pytest.mark.parametrize(
    ("query", "staging_checks", "report_checks"),
    [
        (queries.stage_trips, 2, 0),
        (queries.daily_trips_report, 0, 9),
        (queries.stage_trips_incremental, 2, 0),
        (queries.refresh_daily_report, 2, 9),
    ],
)
def test_jobs_run_quality_checks_on_all_stored_rows(
    spark, awkward_data, caplog, query, staging_checks, report_checks
):
    with caplog.at_level(logging.INFO, "tripmart.quality.checks"):
        row_count = query(spark, awkward_data).count()
    staging_logs, report_logs = (
        [message for message in caplog.messages if name in message]
        for name in ("staged_trips", "trips_report")
    )
    assert (len(staging_logs), len(report_logs)) == (staging_checks, report_checks)
    assert all(
        message.endswith(f" in {row_count} rows")
        for message in report_logs or staging_logs
    )


def test_building_single_step_does_not_modify_other_tables(spark, warehouse):
    elt = Elt(warehouse)
    january = Period.of("2022-01-01", "2022-02-01")
    for step, expected_error in (
        ("summary", "must be one of"),
        ("staging", "does not exist"),
        ("report", "does not exist"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            elt.build(step, january, downstream=True)
    assert not spark.catalog.listTables(warehouse.name)

    elt.raw.append(
        create_df_from_dicts(
            spark,
            [
                {"tpep_pickup_datetime": f"2022-0{month}-10 10:00:00"}
                for month in (1, 2)
            ],
            INGESTED_TRIPS_SCHEMA,
        )
    )
    assert len(elt.build("staging", Period.of_year(2022), downstream=True)) == 11
    files_before = get_input_files(elt.raw, elt.report)
    for full_refresh, staged_count in ((False, 2), (True, 1)):
        results = elt.build("staging", january, full_refresh=full_refresh)
        assert [result.checked_rows for result in results] == [
            staged_count,
            staged_count,
        ]
    assert get_input_files(elt.raw, elt.report) == files_before
