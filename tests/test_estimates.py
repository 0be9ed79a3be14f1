"""Tests comparing approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import assert_rows_equal, run_sql_definition, collect_rows
from tripmart.analytics import queries
from tripmart.history.duplicates import estimate_distinct_trips
from tripmart.history.queries import approx_distinct_trips


@pytest.fixture(params=["large_data", "awkward_data", "no_trips"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimated, exact):
    """Assert that all columns match except the last, which may differ by the larger of 5% and 2."""
    expected = {row[:-1]: row[-1] for row in exact}
    assert_rows_equal([row[:-1] for row in estimated], expected)
    assert all(
        abs(row[-1] - expected[row[:-1]]) <= max(2, 0.05 * expected[row[:-1]])
        for row in estimated
    )


def test_distinct_trips(spark, data_dir):
    assert_estimates_close(
        collect_rows(approx_distinct_trips(spark, data_dir)),
        run_sql_definition(data_dir, "exact_distinct_trips"),
    )


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    trips_df = spark.range(200_000).selectExpr(
        "'green' AS taxi_type",
        "TIMESTAMP_NTZ '2022-01-01' AS pickup_datetime",
        "CAST(NULL AS INT) AS vendor_id",
        "1 AS pu_location_id",
        "2 AS do_location_id",
        "id / 100 AS total_amount",
    )
    estimate = estimate_distinct_trips(trips_df.coalesce(1)).first().approx_trips
    assert (
        estimate
        == estimate_distinct_trips(trips_df.union(trips_df).repartition(5))
        .first()
        .approx_trips
    )
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_distinct_routes(spark, data_dir):
    estimated = collect_rows(queries.approx_distinct_routes(spark, data_dir))
    assert_estimates_close(
        estimated, run_sql_definition(data_dir, "exact_distinct_routes")
    )


def test_duration_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = {
        (service, zone): durations
        for service, zone, durations in run_sql_definition(data_dir, "sorted_durations")
    }
    estimated = collect_rows(queries.approx_duration_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in estimated],
        [(*group, len(durations)) for group, durations in exact.items()],
    )
    for service, zone, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(exact[service, zone], value) + 1
            max_rank = bisect_right(exact[service, zone], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_stratified_sample_is_proportional_subset_of_population(spark, data_dir):
    population_sql = "SELECT *, date_trunc('month', pickup_datetime)::DATE FROM defined"
    population = run_sql_definition(data_dir, "union_trips", population_sql)
    sample = collect_rows(queries.sample_trips_stratified(spark, data_dir))
    assert Counter(repr(row[:-1]) for row in sample) <= Counter(map(repr, population))

    strata = Counter(row[-2:] for row in population)
    assert Counter(row[-3:] for row in sample) == {
        (*key, size): math.ceil(size / 100) for key, size in strata.items()
    }
    sampled_payment_counts = Counter(row[-4:-1] for row in sample)
    for payment_stratum_key, size in Counter(row[-3:] for row in population).items():
        assert abs(sampled_payment_counts[payment_stratum_key] - size / 100) < 2
