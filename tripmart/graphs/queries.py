"""Entry points for running graph analyses on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.graphs import networks
from tripmart.models.star import read_star
from tripmart.sources.tables import SourceTables


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group for-hire bases that are connected by dispatching each other's vehicles."""
    return networks.base_affiliation_groups(SourceTables(spark, data_dir).fhv)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count."""
    return networks.zone_flow_rank(*read_star(spark, data_dir))


def zone_shortest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between zones, including pairs without direct trips."""
    return networks.zone_shortest_times(read_star(spark, data_dir).fact)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into communities: service areas in which most trips are internal."""
    return networks.zone_communities(*read_star(spark, data_dir))
