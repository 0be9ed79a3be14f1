"""Modularity-based community detection on weighted graphs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from tripmart.execution import materialize
from tripmart.graphs.components import (
    compose_labels,
    connected_components,
    relabel_edges,
)


def detect_communities(
    nodes: DataFrame, edges: DataFrame, min_kept_share: float = 0.5
) -> DataFrame:
    """Assign a ``component`` label to each ``node``. Expects at most one ``weight`` per (``src``, ``dst``).

    Each iteration merges every community with the neighbour that gives the highest modularity gain, until
    no gain is positive. Then each community whose internal share of outgoing weight is at most
    ``min_kept_share`` merges with its top outflow target, until all exceed the threshold.
    """
    labels = nodes.selectExpr("node", "node AS component")
    edges = materialize(edges)
    for select_merge_pairs in (
        _best_merge_candidates,
        partial(_top_outflow_targets, min_kept_share=min_kept_share),
    ):
        while not (merge_pairs := materialize(select_merge_pairs(edges))).isEmpty():
            merged_labels = connected_components(merge_pairs)
            labels = materialize(compose_labels(labels, merged_labels))
            edges = materialize(
                relabel_edges(edges, merged_labels)
                .groupBy("src", "dst")
                .agg(F.sum("weight").alias("weight"))
            )
    return labels


def _best_merge_candidates(edges: DataFrame) -> DataFrame:
    """Return each node's neighbour with the highest positive modularity gain, if any."""
    symmetric_edges = edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )
    edge_weights = symmetric_edges.groupBy("src", "dst").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    degrees = edge_weights.groupBy("src").agg(F.sum("weight").alias("src_degree"))
    expected_weight = (
        col("src_degree")
        * col("dst_degree")
        / edge_weights.agg(F.sum("weight")).scalar()
    )
    return (
        edge_weights.join(degrees, "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .withColumn("gain", col("weight") - expected_weight)
        .filter("src != dst AND gain > 0")
        .groupBy("src")
        .agg(expr("max(struct(gain, dst)).dst AS dst"))
    )


def _top_outflow_targets(edges: DataFrame, min_kept_share: float) -> DataFrame:
    """Return the highest-weight external target of each node whose self-loop share is at most ``min_kept_share``."""
    outflow_stats = edges.groupBy("src").agg(
        expr("sum(IF(src = dst, weight, 0)) / sum(weight) AS kept_share"),
        expr("max(IF(src != dst, struct(weight, dst), NULL)).dst AS dst"),
    )
    return outflow_stats.filter(
        (col("kept_share") <= min_kept_share) & isnotnull("dst")
    ).select("src", "dst")
