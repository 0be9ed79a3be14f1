from datetime import datetime

import pytest
from pyspark.sql.functions import input_file_name, raise_error

from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_input_files,
    create_df,
    collect_rows,
    crash_on_call,
)
from tripmart.filesystem import FileSystem
from tripmart.periods import Period
from tripmart.sinks import compaction
from tripmart.sinks.incremental import (
    DuplicateKeyError,
    append_new_rows,
    delete_insert,
    merge,
    replace_window,
    upsert_latest,
)
from tripmart.sinks.ledger import Ledger
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Table, Warehouse

SCHEMA = "time timestamp_ntz, id int, note string"
DAILY_PARTITIONING = Partitioning("day", "time", "day")


def make_timestamp(day, hour=0):
    return datetime(2022, 1, day, hour)


EXISTING_ROWS = [
    (make_timestamp(1, 6), 1, "old"),
    (make_timestamp(1, 18), 2, "old"),
    (make_timestamp(2), 3, "old"),
    (make_timestamp(3), None, "old"),
    (None, 5, "old"),
]


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("events", DAILY_PARTITIONING).replace(
        create_df(spark, EXISTING_ROWS, SCHEMA)
    )


def test_replace_overwrites_schema_and_data(spark, warehouse, table):
    replaced_table = warehouse.table("events").replace(
        create_df(spark, [(1.5,)], "other double")
    )
    assert replaced_table.read().columns == ["other"]
    assert_rows_equal(replaced_table.read(), [(1.5,)])


def test_create_preserves_existing_table(table):
    table.create(table.read().schema)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_append_matches_columns_by_name_and_evolves_schema(spark, table):
    batch_df = create_df(
        spark,
        [(True, "new", make_timestamp(1))],
        "`Odd.name` boolean, note string, time timestamp_ntz",
    )
    assert table.append(batch_df) == ["Odd.name"]
    assert_rows_equal(
        table.read(),
        [
            *((*row, None) for row in EXISTING_ROWS),
            (make_timestamp(1), None, "new", True),
        ],
    )


def test_view_reflects_source_table_changes(spark, warehouse, table):
    view = warehouse.replace_view(
        "counted", "SELECT count(*) AS events FROM {source}", source=table
    )
    assert_rows_equal(view.read(), [(5,)])
    table.replace(create_df(spark, EXISTING_ROWS[:2], SCHEMA))
    assert_rows_equal(view.read(), [(2,)])


def test_read_window_prunes_partitions(table):
    window_df = table.read_window(Period(make_timestamp(1, 12), make_timestamp(3)))
    assert_rows_equal(window_df, EXISTING_ROWS[1:3])
    assert {file.split("/")[-2] for file in window_df.inputFiles()} == {
        "day=2022-01-01",
        "day=2022-01-02",
    }
    assert (
        len(
            table.read_partitions(
                [make_timestamp(3).date(), None, make_timestamp(1).date()]
            ).inputFiles()
        )
        == 3
    )


def test_write_preserves_session_config(spark, table):
    conf_before = spark.conf.getAll
    table.append(create_df(spark, EXISTING_ROWS, SCHEMA))
    assert spark.conf.getAll == conf_before


def test_overwrite_partitions_rejects_table_without_dynamic_overwrite(spark, warehouse):
    static_overwrite_table = warehouse.table("foreign", DAILY_PARTITIONING)
    spark.sql(
        f"CREATE TABLE {static_overwrite_table.name} ({SCHEMA}, day date) USING parquet PARTITIONED BY (day)"
    )
    with pytest.raises(ValueError, match="dynamic"):
        static_overwrite_table.overwrite_partitions(
            create_df(spark, EXISTING_ROWS, SCHEMA)
        )


def test_failed_update_leaves_table_unchanged(spark, table):
    failing_df = (
        create_df(spark, EXISTING_ROWS, SCHEMA)
        .repartition(2)
        .withColumn("note", raise_error("lost").cast("string"))
    )
    with pytest.raises(Exception, match="lost"):
        replace_window(table, failing_df, Period(make_timestamp(1), make_timestamp(4)))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_failed_replace_preserves_table_and_can_be_retried(spark, warehouse):
    table = warehouse.table("plain")
    df = create_df(spark, EXISTING_ROWS, SCHEMA)
    failing_df = df.repartition(2).withColumn(
        "note", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    table.replace(df)
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_table_can_be_replaced_with_own_subset_then_updated(spark, table):
    table.replace(table.read().filter("id < 4"))
    replace_window(
        table,
        create_df(spark, [], SCHEMA),
        Period(make_timestamp(1), make_timestamp(2)),
    )
    assert_rows_equal(table.read(), [EXISTING_ROWS[2]])


def test_replace_window_preserves_rest_of_partially_covered_partition(spark, table):
    untouched_files = table.read_window(
        Period(make_timestamp(3), make_timestamp(4))
    ).inputFiles()
    batch_df = create_df(
        spark,
        [
            (make_timestamp(1, 12), 7, "new"),
            (make_timestamp(1, 11), 8, "too early"),
            (make_timestamp(3), 9, "too late"),
        ],
        SCHEMA,
    )
    for _ in range(2):
        replace_window(
            table, batch_df, Period(make_timestamp(1, 12), make_timestamp(3))
        )
        assert_rows_equal(
            table.read(),
            [EXISTING_ROWS[0], (make_timestamp(1, 12), 7, "new"), *EXISTING_ROWS[3:]],
        )
    assert (
        table.read_window(Period(make_timestamp(3), make_timestamp(4))).inputFiles()
        == untouched_files
    )


def test_replace_window_with_empty_batch_deletes_rows_in_window(spark, table):
    replace_window(
        table,
        create_df(spark, [], SCHEMA),
        Period(make_timestamp(1), make_timestamp(3, 1)),
    )
    assert_rows_equal(table.read(), EXISTING_ROWS[4:])
    table.append(create_df(spark, EXISTING_ROWS[:1], SCHEMA))
    assert_rows_equal(table.read(), [EXISTING_ROWS[0], EXISTING_ROWS[4]])


def test_replacing_adjacent_windows_matches_replacing_combined_window(spark, table):
    batch_rows = [
        (make_timestamp(day, hour), hour, "new")
        for day in (1, 3)
        for hour in (0, 11, 12, 23)
    ]
    for window in (
        Period(make_timestamp(1), make_timestamp(1, 12)),
        Period(make_timestamp(1, 12), make_timestamp(4)),
    ):
        replace_window(table, create_df(spark, batch_rows, SCHEMA), window)
    assert_rows_equal(table.read(), [*batch_rows, EXISTING_ROWS[4]])


def test_merge_updates_all_columns_and_matches_null_keys(spark, table):
    batch_rows = [
        (make_timestamp(1, 6), 1, None),
        (make_timestamp(3), None, "new"),
        (None, 5, "new"),
        (make_timestamp(9), 1, "new"),
    ]
    for _ in range(2):
        merge(table, create_df(spark, batch_rows, SCHEMA), ["id", "time"])
        assert_rows_equal(table.read(), [*EXISTING_ROWS[1:3], *batch_rows])


def test_merge_can_move_row_to_another_partition(spark, warehouse):
    table = warehouse.table("moves", DAILY_PARTITIONING)
    merge(
        table,
        create_df(spark, [(None, 1, "a"), (make_timestamp(1), 2, "a")], SCHEMA),
        ["id"],
        action_column="action",
    )
    merge(
        table,
        create_df(spark, [(make_timestamp(5), 1, "b")], SCHEMA),
        ["id"],
        action_column="action",
    )
    assert_rows_equal(
        table.read(),
        [
            (make_timestamp(5), 1, "b", "updated"),
            (make_timestamp(1), 2, "a", "inserted"),
        ],
    )


def test_merge_rejects_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError):
        merge(
            table,
            create_df(
                spark,
                [(make_timestamp(1), None, "a"), (make_timestamp(1), None, "b")],
                SCHEMA,
            ),
            ["time", "id"],
        )
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_delete_insert_preserves_duplicates_in_batch(spark, table):
    batch_rows = [
        (make_timestamp(1), 3, "new"),
        (make_timestamp(1), 3, "new"),
        (make_timestamp(8), None, "new"),
    ]
    for rows in (batch_rows, batch_rows, []):
        delete_insert(table, create_df(spark, rows, SCHEMA), ["id"])
        assert_rows_equal(
            table.read(), [*EXISTING_ROWS[:2], EXISTING_ROWS[4], *batch_rows]
        )


def test_upsert_latest_ignores_older_versions(spark, warehouse):
    table = warehouse.table("versions", DAILY_PARTITIONING)
    for version in (2, 3, 1):
        upsert_latest(
            table,
            create_df(spark, [(make_timestamp(1), version, "x")], SCHEMA),
            ["time"],
            version="id",
        )
    assert_rows_equal(table.read(), [(make_timestamp(1), 3, "x")])
    with pytest.raises(ValueError, match="must include time"):
        upsert_latest(table, create_df(spark, [], SCHEMA), ["note"], version="id")


@pytest.mark.parametrize(
    "upsert",
    [
        lambda table, batch_df: merge(table, batch_df, ["time"]),
        lambda table, batch_df: upsert_latest(table, batch_df, ["time"], "id"),
    ],
    ids=["merge", "newest"],
)
def test_upsert_rewrites_only_partitions_with_updated_rows(spark, warehouse, upsert):
    rows = [
        (datetime(2022, month, day), 1, "old") for month in (1, 2, 3) for day in (1, 2)
    ]
    table = warehouse.table("months", DAILY_PARTITIONING).replace(
        create_df(spark, rows, SCHEMA)
    )
    files_before = get_input_files(table)
    upsert(table, create_df(spark, [(make_timestamp(1, 5), 1, "added")], SCHEMA))
    assert files_before < get_input_files(table)
    upsert(table, create_df(spark, [(make_timestamp(2), 2, "changed")], SCHEMA))
    assert [file.split("/")[-2] for file in files_before - get_input_files(table)] == [
        "day=2022-01-02"
    ]
    assert_rows_equal(
        table.read(),
        [
            rows[0],
            (make_timestamp(1, 5), 1, "added"),
            (make_timestamp(2), 2, "changed"),
            *rows[2:],
        ],
    )


def test_upsert_latest_skips_write_for_same_or_older_versions(spark, table):
    files_before = get_input_files(table)
    upsert_latest(
        table,
        create_df(spark, [EXISTING_ROWS[0], (make_timestamp(2), 2, "older")], SCHEMA),
        ["time"],
        version="id",
    )
    assert get_input_files(table) == files_before


def test_empty_partition_is_dropped_when_table_path_has_special_characters(
    spark, tmp_path
):
    table = Warehouse(spark, "odd_place", str(tmp_path / "100% odd name")).table(
        "events", DAILY_PARTITIONING
    )
    table.replace(create_df(spark, EXISTING_ROWS, SCHEMA)).replace(
        create_df(spark, EXISTING_ROWS[:1], SCHEMA)
    )
    assert_rows_equal(table.read(), EXISTING_ROWS[:1])


@pytest.fixture
def crowded(spark, table):
    """Return a table with two files in every partition except January 3."""
    table.append(create_df(spark, [*EXISTING_ROWS[1:3], EXISTING_ROWS[4]], SCHEMA))
    return table


def test_compaction_rewrites_only_partitions_with_too_many_files(crowded):
    rows = collect_rows(crowded.read())
    files_before = get_input_files(crowded)
    report_df = compaction.compact(crowded, step_bytes=4_000).drop("bytes_before")
    rewritten_partitions = [
        (day, 2, 1, True)
        for day in (make_timestamp(1).date(), make_timestamp(2).date(), None)
    ]
    assert_rows_equal(
        report_df, [(make_timestamp(3).date(), 1, 1, False), *rewritten_partitions]
    )
    assert_rows_equal(crowded.read(), rows)
    assert len(files_before & get_input_files(crowded)) == 1
    assert not any(row.rewritten for row in compaction.compact(crowded).collect())


def test_compaction_distributes_identical_rows_evenly_across_files(spark, warehouse):
    table = warehouse.table("equal", Partitioning.by_value("part"))
    table.replace(
        spark.range(900, numPartitions=9).selectExpr("'same' AS note", "1 AS part")
    )
    [baseline_report] = compaction.compact(table, target_bytes=1).collect()
    [report] = compaction.compact(
        table, baseline_report.bytes_before // 3 + 1
    ).collect()
    assert (report.files_before, report.files_after) == (9, 3)
    assert all(
        290 < count < 310
        for _, count in collect_rows(table.read().groupBy(input_file_name()).count())
    )


@pytest.mark.parametrize(
    ("owner", "method", "call_no"),
    [
        (Table, "replace", 2),
        (Table, "drop_partitions", 1),
        (FileSystem, "move_content", 2),
        (Table, "add_partitions", 1),
    ],
)
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, crowded, monkeypatch, owner, method, call_no
):
    rows = collect_rows(crowded.read())
    crash_on_call(monkeypatch, owner, method, call_no)
    with pytest.raises(SimulatedCrash):
        compaction.compact(crowded)
    crowded.append(create_df(spark, EXISTING_ROWS, SCHEMA))
    compaction.compact(crowded)
    assert_rows_equal(crowded.read(), rows + EXISTING_ROWS)
    assert len(get_input_files(crowded)) == 4
    assert [table.name for table in spark.catalog.listTables(crowded.database)] == [
        "events"
    ]


def test_compaction_aborts_swap_on_row_count_mismatch(crowded, monkeypatch):
    files_before = get_input_files(crowded)
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: original_replace(table, df.filter("id != 1")),
    )
    with pytest.raises(RuntimeError, match="other row counts"):
        compaction.compact(crowded)
    assert get_input_files(crowded) == files_before


@pytest.mark.parametrize("partitioning", [None, DAILY_PARTITIONING])
def test_append_new_rows_skips_duplicates(spark, warehouse, partitioning):
    table = warehouse.table("seen", partitioning)
    append_new_rows(table, create_df(spark, EXISTING_ROWS[:3] * 2, SCHEMA))
    initial_rows = collect_rows(table.read())
    append_new_rows(table, create_df(spark, EXISTING_ROWS, SCHEMA))
    assert_rows_equal(table.read().drop("fingerprint"), EXISTING_ROWS)
    assert set(initial_rows) < set(collect_rows(table.read()))


def test_ledger_counts_only_runs_with_completed_periods(warehouse):
    days = Period(make_timestamp(1), make_timestamp(4)).split("day")
    table = warehouse.table("ledger")
    Ledger(table).record("yellow", days[:2])
    for ledger in (Ledger(table), Ledger(table)):
        assert (
            ledger.run_no,
            ledger.pending("yellow", days),
            ledger.pending("green", days),
        ) == (2, days[2:], days)
