"""Streaming tests that simulate a crash before each micro-batch commits, forcing it to be replayed."""

import threading
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from time import sleep

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql_definition,
    create_df,
    create_df_from_dicts,
    collect_rows,
)
from tripmart.definitions import sql_definition
from tripmart.models.cleaning import FULL_HISTORY
from tripmart.models.staging import conform_trips, stage_fhv
from tripmart.models.star import dim_locations
from tripmart.periods import Period
from tripmart.plans.elt import Elt
from tripmart.schemas import (
    FHV_TRIPS_SCHEMA,
    INGESTED_TRIPS_SCHEMA,
    PAYMENT_LOOKUP_SCHEMA,
)
from tripmart.sources.tables import SourceTables
from tripmart.streaming import loads, totals
from tripmart.streaming.runner import StreamRun, read_stream
from tripmart.streaming.sessions import BaseSessions
from tripmart.tuning import overridden


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """Run config that fails once per micro-batch, after the write but before Spark commits the batch."""

    written: Counter = field(default_factory=Counter)

    def until_done(self, start_query):
        while True:
            try:
                start_query(self).awaitTermination()
            except Exception as error:
                if "made-up crash" not in str(error):
                    raise
            else:
                assert len(self.written) > 1 and set(self.written.values()) == {2}
                return

    def start(self, stream_df, write_batch, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            self.written[batch_id] += 1
            if self.written[batch_id] == 1:
                raise RuntimeError("made-up crash")

        return super().start(stream_df, write_and_crash, mode)


@pytest.fixture
def run(tmp_path):
    return CrashingRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def stream_of(spark, tmp_path_factory):
    def create_stream(df, num_batches=2):
        """Return a file stream with the rows of `df` split round-robin across micro-batches."""
        input_dir = tmp_path_factory.mktemp("inbox")
        arrow_table = df.toArrow()
        for batch_index in range(num_batches):
            pq.write_table(
                arrow_table[batch_index::num_batches],
                input_dir / f"{batch_index}.parquet",
            )
        return read_stream(spark, str(input_dir), df.schema, files_per_batch=1)

    return create_stream


@pytest.fixture
def source(spark, awkward_data):
    return SourceTables(spark, awkward_data)


def test_stop_waits_for_in_flight_write(spark, warehouse, stream_of, tmp_path):
    table = warehouse.table("numbers")
    write_started = threading.Event()

    def write_slowly(batch_df, _):
        write_started.set()
        sleep(1)
        table.append(batch_df)

    query = StreamRun(str(tmp_path / "checkpoint")).start(
        stream_of(spark.range(10)), write_slowly
    )
    assert write_started.wait(60)
    query.stop()
    assert (table.read().count(), query.exception()) == (5, None)


def test_each_line_is_loaded_or_quarantined_exactly_once(
    warehouse, source, stream_of, run
):
    loader = loads.LineLoader(warehouse)
    run.until_done(
        partial(loader.start, stream_of(source.landed_lines), source.landed_files)
    )
    assert_matches_sql(
        loader.quarantine.read().drop("batch_id"),
        source.folder,
        sql_definition("quarantine_bad_lines"),
    )
    accepted_lines_sql = """
        SELECT line_id, source_url, defined.taxi_type, wholes['vendorid']
        FROM defined JOIN landed_files USING (file_id)
    """
    loaded_df = loader.trips.read().select(
        "line_id", "source_url", "taxi_type", "vendorid"
    )
    assert_rows_equal(
        loaded_df,
        run_sql_definition(source.folder, "accepted_lines", accepted_lines_sql),
    )
    assert (
        sum(file.loaded_rows for file in loader.progress().collect())
        == loaded_df.count()
    )


def test_streaming_staging_matches_batch_result(warehouse, source, stream_of, run):
    elt = Elt(warehouse)
    run.until_done(
        partial(
            loads.start_staging, elt, stream_of(source.ingested), window=FULL_HISTORY
        )
    )
    assert_matches_sql(elt.staging.read(), source.folder, sql_definition("stage_trips"))


def test_streaming_report_matches_batch_result(warehouse, source, stream_of, run):
    elt = Elt(warehouse, "day")
    raw_stream = stream_of(source.ingested)
    run.until_done(
        partial(
            loads.start_daily_report,
            elt,
            raw_stream,
            source.payments,
            window=FULL_HISTORY,
        )
    )
    assert_matches_sql(
        elt.report.read(), source.folder, sql_definition("daily_report_by_payment_name")
    )


def test_newer_version_retracts_older_version_from_aggregate(
    spark, warehouse, tmp_path
):
    elt = Elt(warehouse)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    payments_df = create_df(
        spark, [(1, "card"), (2, "cash"), (3, "waived")], PAYMENT_LOOKUP_SCHEMA
    )
    for version, expected_payment_name in ((2, "cash"), (3, "waived"), (1, "waived")):
        record = {
            "payment_type": float(version),
            "extracted_at": datetime(2022, 2, version),
        }
        batch_df = create_df_from_dicts(
            spark,
            [record | {"tpep_pickup_datetime": "2022-01-05 10:00:00"}],
            INGESTED_TRIPS_SCHEMA,
        )
        pq.write_table(batch_df.toArrow(), input_dir / f"{version}.parquet")
        raw_stream = read_stream(spark, str(input_dir), INGESTED_TRIPS_SCHEMA)
        loads.start_daily_report(
            elt, raw_stream, payments_df, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        assert_rows_equal(
            elt.report.read().select("payment_type_name", "trip_count"),
            [(expected_payment_name, 1)],
        )


def test_streaming_revenue_matches_batch_result(warehouse, source, stream_of, run):
    table = warehouse.table("revenue")
    yellow_stream = stream_of(source.yellow)
    green_stream = stream_of(source.green, num_batches=1)
    run.until_done(
        partial(
            totals.start_zone_revenue,
            table,
            yellow_stream,
            green_stream,
            dim_locations(source.zones),
        )
    )
    assert_matches_sql(
        table.read(), source.folder, sql_definition("monthly_zone_revenue")
    )


def test_quality_monitor_counts_violations_per_extraction(
    spark, warehouse, stream_of, run
):
    valid_row = {
        "lpep_pickup_datetime": "2022-01-05 10:00:00",
        "_source_url": "a",
        "payment_type": float("nan"),
    }
    invalid_row = {"_source_url": "b", "total_amount": -1.0, "payment_type": 1.5}
    raw_df = create_df_from_dicts(
        spark,
        [valid_row, valid_row, invalid_row, invalid_row | {"payment_type": 5.0}],
        INGESTED_TRIPS_SCHEMA,
    )
    table = warehouse.table("checks")
    run.until_done(partial(totals.start_quality_monitor, table, stream_of(raw_df)))
    assert_rows_equal(
        table.read(), [("a", None, 2, 0, 0, 0, True), ("b", None, 2, 2, 2, 1, False)]
    )


def test_each_pickup_is_counted_in_two_sliding_windows(
    warehouse, source, stream_of, run
):
    table = totals.demand_table(warehouse)
    period = Period.of("2019-01-01", "2021-01-01")
    trips_stream = conform_trips(stream_of(source.yellow), "yellow")
    run.until_done(
        partial(
            totals.start_demand_windows,
            table,
            trips_stream,
            dim_locations(source.zones),
            period,
        )
    )

    borough_by_zone = dict(collect_rows(source.zones.select("locationid", "borough")))
    pickup_counts = Counter()
    passenger_counts = Counter()
    for pickup_time, zone_id, passengers in collect_rows(
        source.yellow.select("tpep_pickup_datetime", "pulocationid", "passenger_count")
    ):
        if (
            pickup_time
            and period.start <= pickup_time < period.end
            and zone_id in borough_by_zone
        ):
            latest_window_start = pickup_time.replace(
                minute=pickup_time.minute // 30 * 30, second=0, microsecond=0
            )
            for start in (
                latest_window_start,
                latest_window_start - timedelta(minutes=30),
            ):
                window_key = (
                    start,
                    start + timedelta(hours=1),
                    borough_by_zone[zone_id],
                )
                pickup_counts[window_key] += 1
                passenger_counts[window_key] += passengers or 0
    assert_rows_equal(
        table.read(),
        [
            (*window_key, count, passenger_counts[window_key])
            for window_key, count in pickup_counts.items()
        ],
    )
    assert len(table.read().inputFiles()) == len(
        {(start.year, start.month) for start, *_ in pickup_counts}
    )


def test_trip_from_another_batch_merges_two_sessions(spark, warehouse, stream_of, run):
    def make_timestamp(time_of_day):
        return datetime.fromisoformat(f"2019-03-10 {time_of_day}")

    dispatches = [
        ("b1", "01:29:00"),
        (" B1", "01:59:00"),
        ("B1", "02:29:00"),
        ("B1", "02:29:00"),
    ]
    dispatches += [
        ("B1", "02:59:00.000001"),
        ("B2", "02:00:00"),
        ("", "02:00:00"),
        ("B2", "25:00:00"),
    ]
    rows = [
        {"dispatching_base_num": base, "pickup_datetime": f"2019-03-10 {time_of_day}"}
        for base, time_of_day in dispatches
    ]
    sessions = BaseSessions(warehouse)
    run.until_done(
        partial(
            sessions.start,
            stage_fhv(stream_of(create_df_from_dicts(spark, rows, FHV_TRIPS_SCHEMA))),
        )
    )
    assert_rows_equal(
        sessions.read(),
        [
            ("B1", make_timestamp("01:29:00"), make_timestamp("02:29:00"), 4),
            (
                "B1",
                make_timestamp("02:59:00.000001"),
                make_timestamp("02:59:00.000001"),
                1,
            ),
            ("B2", make_timestamp("02:00:00"), make_timestamp("02:00:00"), 1),
        ],
    )


@pytest.mark.parametrize("grain", ["day", "month"])
def test_partial_sessions_are_compacted_and_merged_across_partitions(
    spark, warehouse, stream_of, tmp_path, grain
):
    pickup_times = [
        datetime(2019, 1, 31, 23) + timedelta(minutes=20 * step) for step in range(6)
    ]
    pickup_times.append(datetime(2019, 2, 1, 9))
    trips_df = create_df_from_dicts(
        spark,
        [
            {"dispatching_base_num": "B1", "pickup_datetime": str(pickup_time)}
            for pickup_time in pickup_times
        ],
        FHV_TRIPS_SCHEMA,
    )
    sessions = BaseSessions(warehouse, grain=grain)
    sessions.start(
        stage_fhv(stream_of(trips_df, num_batches=3)), StreamRun(str(tmp_path))
    ).awaitTermination()
    assert_rows_equal(
        sessions.read(),
        [
            ("B1", pickup_times[0], pickup_times[5], 6),
            ("B1", pickup_times[6], pickup_times[6], 1),
        ],
    )
    assert (
        sessions.bursts.read().count(),
        len(sessions.bursts.read().inputFiles()),
    ) == (3, 2)


def test_state_store_uses_configured_shuffle_partitions(
    spark, warehouse, stream_of, tmp_path
):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    raw_stream = stream_of(
        create_df_from_dicts(spark, [{"_source_url": "a"}], INGESTED_TRIPS_SCHEMA),
        num_batches=1,
    )
    with overridden(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
        totals.start_quality_monitor(
            warehouse.table("checks"), raw_stream, StreamRun(str(tmp_path))
        ).awaitTermination()
    assert len(list(tmp_path.glob("state/0/[0-9]*"))) == num_partitions
