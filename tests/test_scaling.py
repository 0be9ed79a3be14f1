"""Tests for the query plan properties that jobs need to scale to a large cluster."""

from types import SimpleNamespace

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, collect_rows
from tripmart.cli import named_queries
from tripmart.definitions import sql_definition
from tripmart.execution import cached, materialize, release_scratch, get_shared_dir
from tripmart.models.cleaning import stage_trips
from tripmart.models.star import dim_locations
from tripmart.operators import joins
from tripmart.periods import Period
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources.tables import SourceTables
from tripmart.tuning import (
    MAX_PIECE_BYTES,
    MIN_PIECE_BYTES,
    overridden,
    tuned_for_writing,
)

QUERIES = named_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ != "tripmart.plans.queries"
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert not [
        node
        for node in ("Python", "InPandas", "InArrow", "CartesianProduct", "NestedLoop")
        if node in plan
    ]


def test_fact_table_is_built_without_shuffle(spark, small_data, plan_of):
    plan = plan_of(QUERIES["fct_trips"](spark, small_data))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_revenue_prunes_columns_and_shuffles_once(spark, small_data, plan_of):
    plan = plan_of(QUERIES["monthly_zone_revenue"](spark, small_data))
    assert "IsNotNull(vendorid)" in plan and "fare_amount" not in plan
    assert plan.count("hashpartitioning") == 1


def test_staging_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(
        stage_trips(
            SourceTables(spark, small_data).ingested,
            Period.of("2022-02-01", "2022-03-01"),
        )
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2022-02-01)" in plan
    assert "row_number(), 1, Partial" in plan and plan.count("hashpartitioning") == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = spark.range(0, 500_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id",
        "date_add(DATE '2022-01-01', IF(id % 100 = 0, 1, 0)) AS time",
    )
    table = warehouse.table("skewed", Partitioning("day", "time", "day")).replace(
        skewed_df
    )
    partition_dirs = [file.split("/")[-2] for file in table.read().inputFiles()]
    assert (
        partition_dirs.count("day=2022-01-01") > 2
        and partition_dirs.count("day=2022-01-02") == 1
    )


def test_small_write_does_not_reduce_advisory_partition_size_of_large_write(spark):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with tuned_for_writing(spark.range(10)):
        with tuned_for_writing(spark.range(10**12)), tuned_for_writing(spark.range(10)):
            assert int(spark.conf.get(advisory_size_key)) == MAX_PIECE_BYTES
        assert int(spark.conf.get(advisory_size_key)) == MIN_PIECE_BYTES
    assert spark.conf.get(advisory_size_key, None) is None
    with overridden(spark, advisory_size_key, "1g"), tuned_for_writing(spark.range(10)):
        assert spark.conf.get(advisory_size_key) == "1g"


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcasting so joins are planned as if every lookup table were large."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "monthly_zone_revenue",
        "quarantine_bad_lines",
        "diff_extractions",
        "delete_insert_trips",
        "link_trip_versions",
    ],
)
def test_results_do_not_depend_on_broadcasting(spark, awkward_data, plan_of, name):
    result_df = QUERIES[name](spark, awkward_data)
    assert "Broadcast" not in plan_of(result_df)
    assert_matches_sql(result_df, awkward_data, sql_definition(name))


def test_stratified_sample_is_unchanged_when_too_large_to_broadcast(
    spark, awkward_data, request
):
    broadcast_rows = collect_rows(
        QUERIES["sample_trips_stratified"](spark, awkward_data)
    )
    request.getfixturevalue("nothing_is_small")
    assert_rows_equal(
        QUERIES["sample_trips_stratified"](spark, awkward_data), broadcast_rows
    )


def test_stratified_sample_filters_with_semi_join_before_shuffle(
    spark, small_data, plan_of, request
):
    request.getfixturevalue("nothing_is_small")
    assert "BroadcastHashJoin LeftSemi" in plan_of(
        QUERIES["sample_trips_stratified"](spark, small_data)
    )


def test_is_broadcastable_requires_small_size_estimate(spark):
    filtered_df = spark.range(10**7).where("id < 3")
    assert not joins.is_broadcastable(filtered_df)
    assert joins.is_broadcastable(materialize(filtered_df))


def test_model_does_not_unpersist_cached_input(spark, small_data):
    with cached(SourceTables(spark, small_data).zones) as zones_df:
        dim_locations(zones_df)
        assert zones_df.storageLevel.useMemory
    assert not zones_df.storageLevel.useMemory


def test_materialize_writes_to_shared_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file


def test_release_scratch_removes_only_data_created_by_session(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    with overridden(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with overridden(spark, "spark.checkpoint.dir", str(tmp_path)):
            warehouse = Warehouse.scratch(spark)
            warehouse.table("numbers").replace(materialize(spark.range(3)))
    assert len(list(tmp_path.iterdir())) == 2
    release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]
    assert not spark.catalog.databaseExists(warehouse.name)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
