"""Graph algorithms applied to zones and to for-hire bases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tripmart.execution import materialize
from tripmart.functions.numbers import ratio
from tripmart.functions.trips import normalize_base_number, has_plausible_duration
from tripmart.graphs.communities import detect_communities
from tripmart.graphs.components import (
    connected_components,
    relabel_edges,
    with_component,
)
from tripmart.graphs.paths import shortest_paths
from tripmart.graphs.rank import page_rank
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import ROUTE_KEY


def zone_flow_rank(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each zone's trip-weighted PageRank: the long-run probability that a car taking fares is there."""
    scores = page_rank(_zone_nodes(locations), _flow_edges(fact)).toDF(
        "location_id", "score"
    )
    return locations.join(scores, "location_id").select("location_id", "zone", "score")


def zone_shortest_times(fact: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest travel times between zones from median durations of routes with at least ``min_trips`` trips."""
    # The exact median keeps one count per distinct duration, of which there are under 11,000.
    median_duration = expr(
        "CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration) AS BIGINT)"
    )
    edges = (
        fact.filter(has_plausible_duration())
        .filter("pu_location_id != do_location_id")
        .groupBy(*ROUTE_KEY)
        .agg(median_duration.alias("weight"), count("*").alias("trips"))
        .filter(col("trips") >= min_trips)
        .selectExpr("pu_location_id AS src", "do_location_id AS dst", "weight")
    )
    return shortest_paths(edges).toDF(
        "from_location_id", "to_location_id", "travel_seconds", "leg_count"
    )


def zone_communities(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Assign each zone to a community: a service area in which most trips are internal.

    ``community_id`` is the community's smallest location ID, ``community_trips`` counts its pickups, and
    ``internal_share`` is the fraction of those that also end in it. A zone without trips is its own community.
    """
    edges = materialize(_flow_edges(fact))
    labels = detect_communities(_zone_nodes(locations), edges)
    community_sizes = labels.groupBy("component").agg(
        F.min("node").alias("community_id"), count("*").alias("community_zones")
    )
    internal_trips = F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0))
    trip_stats = (
        relabel_edges(edges, labels)
        .groupBy(col("src").alias("component"))
        .agg(
            F.sum("weight").alias("community_trips"),
            ratio(internal_trips, F.sum("weight")).alias("internal_share"),
        )
    )
    return (
        with_component(
            locations.select("location_id", "zone", "borough"), labels, "location_id"
        )
        .join(community_sizes, "component")
        .join(trip_stats, "component", "left")
        .drop("component")
        .fillna({"community_trips": 0})
    )


def base_affiliation_groups(fhv: DataFrame) -> DataFrame:
    """Group for-hire bases into connected components, linking each dispatching base to its affiliated bases."""
    # Aggregate first, so base numbers are normalized once per distinct pair rather than once per trip.
    edges = materialize(
        fhv.groupBy("dispatching_base_num", "affiliated_base_number")
        .count()
        .select(
            normalize_base_number(col("dispatching_base_num")).alias("src"),
            normalize_base_number(col("affiliated_base_number")).alias("dst"),
            "count",
        )
    )
    bases = (
        edges.selectExpr("stack(2, src, count, dst, 0L) AS (base_num, trips)")
        .filter("base_num IS NOT NULL")
        .groupBy("base_num")
        .agg(F.sum("trips").alias("trips"))
    )
    labelled_bases = materialize(
        with_component(bases, connected_components(edges), "base_num")
    )
    group_stats = labelled_bases.groupBy("component").agg(
        F.min("base_num").alias("group_base"),
        count("*").alias("group_size"),
        F.sum("trips").alias("group_trips"),
    )
    return labelled_bases.join(
        broadcast_if_small(materialize(group_stats)), "component"
    ).drop("component", "trips")


def _zone_nodes(locations: DataFrame) -> DataFrame:
    return locations.selectExpr("location_id AS node")


def _flow_edges(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*ROUTE_KEY).count().toDF("src", "dst", "weight")
