"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tripmart.execution import materialize
from tripmart.operators.joins import broadcast_if_small


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that shares an edge (``src``, ``dst``) with another node.

    The label is one of the component's nodes. Each iteration contracts every node into the minimum of itself
    and its neighbours in a pseudo-random order. This shrinks even a path graph by a constant factor, so the
    iteration count grows with the logarithm of a component's size, not with its diameter (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Adjacency lists are never collected, and
    both sides of each join are materialized, so Spark can split a high-degree node's edges across tasks.
    """
    remaining_edges = materialize(_canonicalize_edges(edges))
    labels = representatives = materialize(_select_representatives(remaining_edges))
    while not (
        remaining_edges := materialize(
            _canonicalize_edges(relabel_edges(remaining_edges, representatives))
        )
    ).isEmpty():
        representatives = materialize(_select_representatives(remaining_edges))
        labels = compose_labels(labels, representatives)
    return materialize(labels)


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their component labels. Unlabelled nodes keep their own ID."""
    return with_component(
        with_component(edges, labels, "src", "src"), labels, "dst", "dst"
    )


def compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Update ``labels`` with the subsequent component merges in ``next_labels``."""
    return with_component(labels, next_labels, "component", "component")


def with_component(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str = "component"
) -> DataFrame:
    """Set ``output_col`` to the component label of ``node_col``, falling back to the node's own ID."""
    lookup = labels.selectExpr("node AS _node", "component AS _label")
    labelled = df.join(broadcast_if_small(lookup), expr(f"{node_col} = _node"), "left")
    return labelled.withColumn(output_col, coalesce("_label", node_col)).drop(
        "_node", "_label"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _select_representatives(edges: DataFrame) -> DataFrame:
    # Break ties by node ID, so hash collisions cannot stall a merge.
    min_endpoint = "least(struct(xxhash64(src) AS hash, src AS id), struct(xxhash64(dst) AS hash, dst AS id))"
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(expr("min(offer).id AS component"))
