"""Evaluate each model on held-out trips."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.support import assert_rows_equal, run_sql_definition, create_df, collect_rows
from tripmart.learning import queries
from tripmart.learning.anomalies import score_trip_anomalies
from tripmart.learning.effects import Grouping, fit_effects
from tripmart.learning.forecast import LEVEL_HALF_LIFE_WEEKS, forecast_borough_demand
from tripmart.learning.regression import predict_trip_duration, quote_trip_fare
from tripmart.learning.rhythms import cluster_zone_rhythms
from tripmart.learning.tips import classify_generous_tips
from tripmart.models.star import read_star
from tripmart.periods import Period

CUTOFF = queries.TRAINING_CUTOFF
TRIP_COLUMNS = "service_type, pickup_datetime, pu_location_id, do_location_id"
VALID_DISTANCE_AND_DURATION_FILTER = (
    "trip_distance > 0 AND trip_distance <= 100 AND trip_duration BETWEEN 60 AND 10800"
)
VALID_FARE_FILTER = "fare_amount > 0 AND fare_amount <= 500"
VALID_CARD_TIP_FILTER = "payment_type = 1 AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0"
GENEROUS_TIP_CONDITION = (
    "5 * tip_amount::VARCHAR::DECIMAL(35, 2) >= fare_amount::VARCHAR::DECIMAL(35, 2)"
)


def query_trips(data_dir, columns, condition):
    return run_sql_definition(
        data_dir, "unrounded_fact", f"SELECT {columns} FROM defined WHERE {condition}"
    )


def test_unseen_category_falls_back_to_coarser_grouping(spark):
    schema = "area string, zone int, y double"
    train_df = create_df(
        spark, [("a", 1, 10.0), ("a", 2, 14.0), ("b", 3, 0.0), ("b", 3, 0.0)], schema
    )
    model = fit_effects(
        train_df,
        col("y"),
        [Grouping(("area",), prior_rows=0), Grouping(("zone",), prior_rows=1)],
    )
    test_df = create_df(spark, [("a", 1, None), ("a", 9, None), ("c", 9, None)], schema)
    assert_rows_equal(
        model.predict(test_df, "guess").drop("y"),
        [("a", 1, 11.0), ("a", 9, 12.0), ("c", 9, 6.0)],
    )


def test_rows_are_weighted_equally_regardless_of_group_size(spark):
    train_df = spark.range(10_100).selectExpr("id < 10000 AS busy")
    model = fit_effects(
        train_df, col("busy").cast("double"), [Grouping(("busy",), prior_rows=1)]
    )
    assert model.mean == pytest.approx(10_000 / 10_100)


@pytest.mark.parametrize(
    ("query", "columns", "kept", "greatest"),
    [
        (
            queries.predict_trip_duration,
            "trip_distance, trip_duration",
            VALID_DISTANCE_AND_DURATION_FILTER,
            math.inf,
        ),
        (queries.quote_trip_fare, "fare_amount", VALID_FARE_FILTER, math.inf),
        (
            queries.classify_generous_tips,
            f"fare_amount, {GENEROUS_TIP_CONDITION}",
            VALID_CARD_TIP_FILTER,
            1,
        ),
    ],
    ids=["duration", "fare", "tips"],
)
def test_every_holdout_trip_gets_one_prediction(
    spark, data_dir, query, columns, kept, greatest
):
    predictions = collect_rows(query(spark, data_dir))
    holdout_trips = query_trips(
        data_dir,
        f"{TRIP_COLUMNS}, {columns}",
        f"{kept} AND pickup_datetime >= '{CUTOFF}'",
    )
    assert_rows_equal([row[:-1] for row in predictions], holdout_trips)
    assert all(0 < row[-1] < greatest for row in predictions)


@pytest.mark.parametrize(
    ("query", "target", "kept", "data", "allowed"),
    [
        (
            queries.predict_trip_duration,
            "trip_duration",
            VALID_DISTANCE_AND_DURATION_FILTER,
            "small_data",
            0.6,
        ),
        (queries.quote_trip_fare, "fare_amount", VALID_FARE_FILTER, "medium_data", 0.8),
    ],
    ids=["duration", "fare"],
)
def test_predictions_beat_training_median_baseline(
    spark, request, query, target, kept, data, allowed
):
    data_dir = request.getfixturevalue(data)
    [(median,)] = query_trips(
        data_dir, f"median({target})", f"{kept} AND pickup_datetime < '{CUTOFF}'"
    )
    actual, predicted = np.array(
        [row[-2:] for row in collect_rows(query(spark, data_dir))]
    ).T
    assert np.abs(actual - predicted).mean() <= allowed * np.abs(actual - median).mean()


def test_tip_classifier_meets_auc_and_calibration_thresholds(spark, medium_data):
    scored_pdf = (
        queries.classify_generous_tips(spark, medium_data).toArrow().to_pandas()
    )
    positive_count = scored_pdf.generous.sum()
    negative_count = (~scored_pdf.generous).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.generous].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.generous.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("model", "forbidden"),
    [
        (predict_trip_duration, {"trip_duration": 77, "fare_amount": 1.0}),
        (
            quote_trip_fare,
            {"fare_amount": 1.0, "trip_distance": 50.0, "trip_duration": 77},
        ),
        (classify_generous_tips, {"tip_amount": 0.0, "total_amount": 1.0}),
    ],
    ids=["duration", "fare", "tips"],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, small_data, model, forbidden
):
    fact_df, locations_df = read_star(spark, small_data)
    fact_df = fact_df.where(
        f"{VALID_DISTANCE_AND_DURATION_FILTER} AND {VALID_FARE_FILTER} AND tip_amount >= 0"
    )
    is_holdout = expr(f"pickup_datetime >= TIMESTAMP_NTZ '{CUTOFF}'")
    perturbed_df = fact_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in forbidden.items()
        }
    )
    expected, actual = (
        collect_rows(model(trips_df, locations_df, CUTOFF))
        for trips_df in (fact_df, perturbed_df)
    )
    assert_rows_equal(
        [(*row[:4], row[-1]) for row in actual],
        [(*row[:4], row[-1]) for row in expected],
    )


def test_forecast_covers_every_borough_and_day(spark, data_dir):
    forecast = collect_rows(queries.forecast_borough_demand(spark, data_dir))
    [(borough_count,)] = run_sql_definition(
        data_dir, "dim_locations", "SELECT count(DISTINCT borough) FROM defined"
    )
    assert len(forecast) == len({row[:2] for row in forecast}) == 28 * borough_count
    assert all(0 <= row[-1] < math.inf for row in forecast)
    actual_trips_sql = """
        SELECT borough, pickup_datetime::DATE AS day, count(*)
        FROM defined JOIN taxi_zone_lookup ON locationid = pu_location_id
        WHERE borough IS NOT NULL AND day BETWEEN '2020-12-04' AND '2020-12-31' GROUP BY ALL
    """
    assert_rows_equal(
        [row[:3] for row in forecast if row[2]],
        run_sql_definition(data_dir, "unrounded_fact", actual_trips_sql),
    )


def test_forecast_beats_historical_mean_without_data_leakage(spark, medium_data):
    history = Period.of("2019-01-01", "2020-12-04")
    daily_mean_sql = f"""
        SELECT borough, count(*) / {(history.end - history.start).days}
        FROM defined JOIN taxi_zone_lookup ON locationid = pu_location_id
        WHERE pickup_datetime >= '{history.start}' AND pickup_datetime < '{history.end}' GROUP BY ALL
    """
    means = dict(run_sql_definition(medium_data, "unrounded_fact", daily_mean_sql))
    fact_df, locations_df = read_star(spark, medium_data)
    forecast_df = forecast_borough_demand(fact_df, locations_df, history)
    errors = [
        (abs(actual - predicted), abs(actual - means[borough]))
        for borough, _, actual, predicted in collect_rows(forecast_df)
    ]
    model_mae, baseline_mae = np.mean(errors, axis=0)
    assert model_mae <= 0.9 * baseline_mae

    history_only_forecast_df = forecast_borough_demand(
        fact_df.where("pickup_datetime < TIMESTAMP_NTZ '2020-12-04'"),
        locations_df,
        history,
    )
    assert_rows_equal(
        history_only_forecast_df.drop("actual_trips"), forecast_df.drop("actual_trips")
    )


def test_forecast_training_includes_first_day_and_zero_trip_days(spark):
    locations_df = create_df(
        spark, [(1, "North")], "location_id bigint, borough string"
    )
    fact_df = create_df(
        spark,
        [(1, datetime(2019, 1, 1))] * 900,
        "pu_location_id bigint, pickup_datetime timestamp_ntz",
    )
    forecast = collect_rows(
        forecast_borough_demand(
            fact_df, locations_df, Period.of("2019-01-01", "2019-01-09"), days=7
        )
    )
    # The training period has two Tuesdays: the second has no trips, and the first is weighted by one week of decay.
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    assert sum(row[-1] for row in forecast) == pytest.approx(900 * decay / (1 + decay))


def test_zones_are_assigned_to_nearest_centroid(spark, medium_data):
    assignments = sorted(collect_rows(queries.cluster_zone_rhythms(spark, medium_data)))
    zones, trip_counts, clusters, distances = map(
        np.array, zip(*assignments, strict=True)
    )
    hourly_counts = np.zeros((zones.max() + 1_000, 24))
    for zone, hour in query_trips(
        medium_data,
        "pu_location_id, hour(pickup_datetime)",
        "pickup_datetime IS NOT NULL",
    ):
        hourly_counts[zone, hour] += 1
    assert np.array_equal(zones, np.flatnonzero(hourly_counts.sum(axis=1) >= 20))
    assert np.array_equal(trip_counts, hourly_counts[zones].sum(axis=1))
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]

    profiles = hourly_counts[zones] / trip_counts[:, None]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(zones)), clusters]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [
        ([], []),
        ([7, 7], [0, 0]),
        ([9, 3, 9], [0, 1, 0]),
        ([4, 3, 3, 2, 1], [0, 1, 1, 2, 3]),
    ],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    trips = [(zone, datetime(2020, 1, 1, hour)) for zone, hour in enumerate(hours)]
    assignments_df = cluster_zone_rhythms(
        create_df(spark, trips, "pu_location_id int, pickup_datetime timestamp_ntz"),
        min_trips=1,
    )
    assert_rows_equal(
        assignments_df,
        [(zone, 1, cluster, 0.0) for zone, cluster in enumerate(clusters)],
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scored_df = queries.score_trip_anomalies(spark, data_dir)
    rows = collect_rows(
        scored_df.select(
            *TRIP_COLUMNS.split(", "), "anomaly_score", "is_anomaly", "reason"
        )
    )
    assert_rows_equal(
        [row[:4] for row in rows], query_trips(data_dir, TRIP_COLUMNS, "true")
    )
    assert all(
        0 <= score < math.inf and is_anomaly == (reason is not None)
        for *_, score, is_anomaly, reason in rows
    )


def test_injected_anomalies_are_flagged_with_few_false_positives(spark, medium_data):
    fact_df, locations_df = read_star(spark, medium_data)
    normal_df = fact_df.where(
        f"rate_code_id = 1 AND trip_distance BETWEEN 1 AND 5 AND {VALID_FARE_FILTER} AND {VALID_DISTANCE_AND_DURATION_FILTER}"
    )
    # Inject anomalies that would pass fixed-threshold checks, tagged with a synthetic vendor ID.
    anomaly_exprs = {"overcharged": "fare_amount * 2", "too_slow": "trip_duration * 8"}
    augmented_df = fact_df
    for index, anomaly_expr in enumerate(anomaly_exprs.values()):
        overrides = {
            "vendor_id": lit(100 + index),
            anomaly_expr.split()[0]: expr(anomaly_expr),
        }
        augmented_df = augmented_df.unionByName(
            normal_df.where(f"second(pickup_datetime) = {index + 1}").withColumns(
                overrides
            )
        )

    scored_pdf = score_trip_anomalies(augmented_df, locations_df).toArrow().to_pandas()
    assert scored_pdf[scored_pdf.vendor_id < 100].is_anomaly.mean() < 0.05
    for index, reason in enumerate(anomaly_exprs):
        assert (
            scored_pdf[scored_pdf.vendor_id == 100 + index].reason == reason
        ).mean() > 0.8
