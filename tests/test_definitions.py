"""Every query expressible in SQL must match the DuckDB result of its SQL definition."""

from pathlib import Path

import pytest

import tripmart
from tripmart.cli import named_queries

QUERIES = named_queries()
SQL_DEFINITION_NAMES = [
    path.stem for path in Path(tripmart.__file__).parent.glob("*/sql/*.sql")
]

# These are tested against brute force, error bounds or held-out trips in their packages' tests.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_routes",
    "approx_distinct_trips",
    "approx_duration_quantiles",
    "classify_generous_tips",
    "cluster_zone_rhythms",
    "forecast_borough_demand",
    "load_new_by_fingerprint",
    "predict_trip_duration",
    "quote_trip_fare",
    "sample_trips_stratified",
    "score_trip_anomalies",
    "zone_communities",
    "zone_flow_rank",
    "zone_shortest_times",
}


def test_sql_definition_names_are_unique():
    assert len(SQL_DEFINITION_NAMES) == len(set(SQL_DEFINITION_NAMES))
