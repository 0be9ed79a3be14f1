import heapq
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    create_df,
    create_df_from_dicts,
    collect_rows,
)
from tripmart.graphs import queries, rank
from tripmart.graphs.communities import detect_communities
from tripmart.graphs.components import connected_components
from tripmart.graphs.paths import shortest_paths
from tripmart.history.versions import link_trip_versions
from tripmart.models.cleaning import CLEAN_TRIPS_SCHEMA

FLOWS_SQL = "SELECT pu_location_id, do_location_id, count(*) FROM defined GROUP BY ALL"


def create_graph(spark, num_nodes, edges):
    return spark.range(num_nodes).toDF("node"), create_df(
        spark, edges, "src bigint, dst bigint, weight bigint"
    )


def group_nodes_by_component(labels):
    members = defaultdict(list)
    for node, label in labels:
        members[label].append(node)
    return sorted(map(sorted, members.values()))


def dijkstra(edges):
    adjacency = defaultdict(list)
    for src, dst, weight in edges:
        adjacency[src].append((dst, weight))
    for start in list(adjacency):
        queue, visited = [(0, 0, start)], set()
        while queue:
            distance, hops, node = heapq.heappop(queue)
            if node in visited:
                continue
            visited.add(node)
            if node != start:
                yield start, node, distance, hops
            for dst, weight in adjacency[node]:
                heapq.heappush(queue, (distance + weight, hops + 1, dst))


def test_connected_components_finds_chain_star_and_pair(spark):
    chain = list(range(500))
    spokes = list(range(1_001, 1_400))
    edges = [
        *pairwise(chain),
        *((spoke, 1_000) for spoke in spokes),
        (-1, -2),
        (-2, -1),
        (-3, -3),
        (None, -4),
    ]
    labels = collect_rows(
        connected_components(create_df(spark, edges, "src int, dst int"))
    )
    assert group_nodes_by_component(labels) == [[-2, -1], chain, [1_000, *spokes]]


def test_trip_versions_are_linked_transitively(spark):
    start, versions = datetime(2022, 1, 1), []
    for step in range(30):
        pickup, dropoff, total = ((step + offset) // 3 for offset in (2, 1, 0))
        timestamps = {
            "pickup_datetime": start + timedelta(minutes=pickup),
            "dropoff_datetime": start + timedelta(hours=dropoff),
        }
        versions.append(
            {
                **timestamps,
                "total_amount": float(total),
                "pu_location_id": 1,
                "do_location_id": 2,
            }
        )
    unrelated_trip = versions[0] | {"do_location_id": 3}
    linked_df = link_trip_versions(
        create_df_from_dicts(
            spark, [*versions, versions[7], unrelated_trip], CLEAN_TRIPS_SCHEMA
        )
    )
    assert_rows_equal(
        linked_df,
        [
            (1, 2, start, start, 0.0, 30, 31, None),
            (1, 3, start, start, 0.0, 1, 1, None),
        ],
    )


def test_zone_scores_satisfy_page_rank_equations(spark, data_dir):
    scores = {
        zone: score
        for zone, _, score in collect_rows(queries.zone_flow_rank(spark, data_dir))
    }
    assert set(scores) == {
        row[0] for row in run_sql_definition(data_dir, "dim_locations")
    }
    flows = run_sql_definition(data_dir, "fct_trips", FLOWS_SQL)
    outgoing_trips = Counter()
    inflow = Counter()
    for src, _, trip_count in flows:
        outgoing_trips[src] += trip_count
    for src, dst, trip_count in flows:
        inflow[dst] += scores[src] * trip_count / outgoing_trips[src]
    dangling_mass = sum(
        score for zone, score in scores.items() if zone not in outgoing_trips
    )
    expected = {
        zone: (0.15 + 0.85 * dangling_mass) / len(scores) + 0.85 * inflow[zone]
        for zone in scores
    }
    assert scores == pytest.approx(expected, rel=1e-10)


def test_page_rank_stops_on_convergence(spark, monkeypatch):
    distances, original_distance = [], rank._distance
    monkeypatch.setattr(
        rank,
        "_distance",
        lambda *states: distances.append(original_distance(*states)) or distances[-1],
    )
    # Node 1 is a dangling node and always teleports, so score(0) = 0.25 + 0.25 * score(1).
    scores_df = rank.page_rank(
        *create_graph(spark, 2, [(0, 1, 7)]), damping=0.5, tolerance=1e-7
    )
    assert dict(collect_rows(scores_df)) == pytest.approx({0: 0.4, 1: 0.6}, abs=1e-7)
    assert distances[-1] <= 1e-7 < min(distances[:-1])


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "no_trips"])
def test_zone_shortest_times_match_dijkstra(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_rows_equal(
        queries.zone_shortest_times(spark, data_dir),
        dijkstra(run_sql_definition(data_dir, "zone_legs")),
    )


def test_shortest_paths_breaks_ties_by_fewest_hops(spark):
    rng = random.Random(2)
    pairs = {(rng.randrange(20), rng.randrange(20)) for _ in range(60)}
    edges = [(src, dst, rng.randint(1, 3)) for src, dst in sorted(pairs)]
    assert_rows_equal(
        shortest_paths(create_graph(spark, 22, edges)[1]), dijkstra(edges)
    )


def test_detects_planted_communities(spark):
    rng = random.Random(3)
    internal_edges = [
        (src, dst, rng.randint(5, 9))
        for src in range(24)
        for dst in range(24)
        if src // 8 == dst // 8
    ]
    nodes_df, edges_df = create_graph(
        spark, 25, [*internal_edges, (0, 8, 2), (9, 16, 2), (17, 1, 2)]
    )
    communities = group_nodes_by_component(
        collect_rows(detect_communities(nodes_df, edges_df))
    )
    assert communities == [[*range(8)], [*range(8, 16)], [*range(16, 24)], [24]]


def test_community_with_low_internal_share_merges_into_top_destination(spark):
    nodes_df, edges_df = create_graph(
        spark, 3, [(0, 0, 100), (1, 1, 100), (2, 2, 5), (2, 0, 2), (2, 1, 3)]
    )
    assert group_nodes_by_component(
        collect_rows(detect_communities(nodes_df, edges_df, min_kept_share=0.4))
    ) == [[0], [1], [2]]
    assert group_nodes_by_component(
        collect_rows(detect_communities(nodes_df, edges_df))
    ) == [[0], [1, 2]]


@pytest.mark.parametrize(
    ("data", "least_areas"), [("medium_data", 3), ("awkward_data", 1), ("no_trips", 0)]
)
def test_most_trips_in_each_service_area_are_internal(
    spark, request, data, least_areas
):
    data_dir = request.getfixturevalue(data)
    zones = queries.zone_communities(spark, data_dir).collect()
    area_by_zone = {zone.location_id: zone.community_id for zone in zones}
    total_trips = Counter()
    internal_trips = Counter()
    assert (
        len(zones)
        == len(area_by_zone)
        == len(run_sql_definition(data_dir, "dim_locations"))
    )
    for src, dst, trip_count in run_sql_definition(data_dir, "fct_trips", FLOWS_SQL):
        total_trips[area_by_zone[src]] += trip_count
        internal_trips[area_by_zone[src]] += trip_count * (
            area_by_zone[src] == area_by_zone[dst]
        )
    assert len(total_trips) >= least_areas and all(
        internal_trips[area] > total_trips[area] / 2 for area in total_trips
    )
    for zone in zones:
        area = zone.community_id
        assert area == min(
            member for member in area_by_zone if area_by_zone[member] == area
        )
        assert zone.community_trips == total_trips[area]
        assert zone.internal_share == (
            internal_trips[area] / total_trips[area] if total_trips[area] else None
        )
