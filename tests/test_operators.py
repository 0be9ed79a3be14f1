import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests.support import NAN, assert_rows_equal, create_df, collect_rows
from tripmart.operators.columns import (
    ColumnCollisionError,
    cast_columns,
    normalize_columns,
    stringify_timestamps,
    union_with_schema_evolution,
)
from tripmart.operators.dedup import keep_latest, keep_latest_with_count
from tripmart.operators.filters import (
    filter_between,
    filter_equals,
    filter_not_null,
    filter_window,
)
from tripmart.operators.joins import join_null_safe
from tripmart.operators.ranks import exact_percentiles, preview
from tripmart.operators.sampling import COPIES_PER_CHUNK, repeat_rows, stratified_sample
from tripmart.periods import Period
from tripmart.tuning import overridden

OLD = datetime(2022, 1, 1)
NEW = datetime(2022, 1, 1, microsecond=1)


def test_closed_and_half_open_ranges(spark):
    year_start = datetime(2019, 1, 1)
    last_midnight = datetime(2019, 12, 31)
    last_morning = datetime(2019, 12, 31, 8)
    timestamps = [
        (year_start,),
        (last_midnight,),
        (last_morning,),
        (datetime(2020, 1, 1),),
        (None,),
    ]
    df = create_df(spark, timestamps, "time timestamp_ntz")
    assert_rows_equal(
        filter_between(df, "time", "2019-01-01", "2019-12-31"), timestamps[:2]
    )
    assert_rows_equal(filter_window(df, "time", Period.of_year(2019)), timestamps[:3])


def test_filters_treat_nan_as_non_null_and_exclude_nulls(spark):
    df = create_df(spark, [(1, NAN), (None, 1.0), (2, None)], "id int, amount double")
    assert_rows_equal(filter_not_null(df, "id", "amount"), [(1, NAN)])
    assert_rows_equal(filter_equals(df, "id", 2), [(2, None)])


def test_null_keys_match_in_a_null_safe_join(spark):
    left_df = create_df(spark, [(1, "a"), (None, "b")], "id int, x string")
    right_df = create_df(spark, [(None, 9)], "id int, y int")
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["id"], "left"),
        [(1, "a", None), (None, "b", 9)],
    )
    assert_rows_equal(join_null_safe(left_df, right_df, ["id"], "anti"), [(1, "a")])


def test_normalize_columns_raises_on_name_collision(spark):
    normalized_df = normalize_columns(
        create_df(spark, [], "VendorID int, DOLocationID int")
    )
    assert normalized_df.columns == ["vendor_id", "do_location_id"]
    with pytest.raises(ColumnCollisionError, match="vendor_id"):
        normalize_columns(create_df(spark, [], "VendorID int, vendor_id int"))


def test_casts_are_strict(spark):
    assert collect_rows(
        cast_columns(create_df(spark, [("7",)], "x string"), {"x": "int"})
    ) == [(7,)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        cast_columns(create_df(spark, [("seven",)], "x string"), {"x": "int"}).collect()


def test_timestamp_columns_are_detected_by_type_or_name(spark):
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 120_000)
    df = create_df(
        spark,
        [(timestamp, 1, 2, 3)],
        "seen timestamp_ntz, Drop_DateTime int, loaded_at int, seat int",
    )
    assert collect_rows(stringify_timestamps(df)) == [
        ("2022-03-13 02:30:00.12", "1", "2", 3)
    ]


def test_union_handles_schema_drift_without_data_loss(spark):
    old_df = create_df(spark, [(1, 2, 3)], "id int, fee bigint, flag int")
    new_df = create_df(
        spark,
        [("N", 0.5, 2**40, True)],
        "flag string, fee double, id bigint, added boolean",
    )
    assert_rows_equal(
        union_with_schema_evolution([old_df, new_df]),
        [(1, 2.0, "3", None), (2**40, 0.5, "N", True)],
    )


def test_dedup_keeps_latest_record_and_breaks_ties_by_smallest_row(spark):
    duplicates = [
        (1, OLD, 0.0, "a"),
        (1, NEW, None, "a"),
        (1, NEW, NAN, "z"),
        (None, NEW, 1.0, None),
        (None, NEW, 1.0, "b"),
        (None, NEW, 1.0, "B"),
        (None, NEW, 1.0, "B"),
        (2, None, 0.0, "a"),
        (2, OLD, 9.0, "z"),
    ]
    expected = [(1, NEW, NAN, "z", 3), (None, NEW, 1.0, "B", 4), (2, OLD, 9.0, "z", 2)]
    for rows, num_partitions in ((duplicates, 1), (duplicates[::-1], 5)):
        df = create_df(
            spark, rows, "id int, extracted_at timestamp_ntz, x double, y string"
        ).repartition(num_partitions)
        assert_rows_equal(keep_latest(df, ["id"]), [row[:-1] for row in expected])
        assert_rows_equal(keep_latest_with_count(df, ["id"]), expected)


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.uniform(-1e3, 1e6) for _ in range(700)],
        "hot": [9.5] * 500 + [rng.uniform(9, 10) for _ in range(301)],
        None: [3.0],
    }
    df = create_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name string, x double",
    )
    percentiles = {"least": 0, "p50": 50, "p99": 99, "greatest": 100}
    expected = [
        (name, len(values), *np.percentile(values, list(percentiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(exact_percentiles(df, ["name"], "x", percentiles), expected)


def test_preview_orders_by_all_columns(spark):
    df = create_df(
        spark,
        [(None, "a"), (2, None), (2, "b"), (2, "b"), (1, "z")],
        "id int, `odd.name` string",
    )
    assert collect_rows(preview(df, 4)) == [
        (1, 1, "z"),
        (2, 2, "b"),
        (3, 2, "b"),
        (4, 2, None),
    ]
    assert collect_rows(preview(df, 0)) == []


def test_stratified_sample_has_exact_size_regardless_of_row_order(spark):
    stratum_sizes = {"one": 1, "even": 200, "over": 201, None: 1_050}
    population = [
        (name, row_id) for name, size in stratum_sizes.items() for row_id in range(size)
    ]
    df, reversed_df = (
        create_df(spark, rows, "name string, id int")
        for rows in (population, population[::-1])
    )
    sample = collect_rows(stratified_sample(df, ["name"], 100))
    sample_counts = Counter((name, size) for name, _, size in sample)
    assert sample_counts == {
        (name, size): math.ceil(size / 100) for name, size in stratum_sizes.items()
    }
    assert len(set(sample)) == len(sample)
    with overridden(spark, "spark.sql.shuffle.partitions", "3"):
        assert_rows_equal(
            stratified_sample(reversed_df.repartition(3), ["name"], 100), sample
        )
    assert set(collect_rows(stratified_sample(df, ["name"], 100, seed=1))) != set(
        sample
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = create_df(
        spark,
        [("all", -1)] * 1_000 + [("all", row_id) for row_id in range(2_000)],
        "name string, id int",
    )
    sample_counts = Counter(
        row_id for _, row_id, _ in collect_rows(stratified_sample(df, ["name"], 10))
    )
    assert (sample_counts[-1], sample_counts.total()) == (100, 300)
    assert 70 < sum(0 <= row_id < 1_000 for row_id in sample_counts) < 130


def test_rows_are_repeated_across_chunks(spark):
    counts = {"none": 0, "one": 1, "many": 2 * COPIES_PER_CHUNK + 1}
    repeated_df = repeat_rows(
        create_df(spark, counts.items(), "name string, times bigint"), "times"
    )
    assert_rows_equal(
        repeated_df.groupBy("name").count(),
        [item for item in counts.items() if item[1]],
    )
