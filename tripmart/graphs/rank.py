"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, try_divide, when

from tripmart.execution import materialize
from tripmart.operators.joins import broadcast_if_small, join_null_safe

ITERATIONS_PER_CHECKPOINT = 8


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges (``src``, ``dst``) with a positive ``weight``. Scores sum to 1.

    Runs power iteration until the L1 distance between consecutive checkpoints is at most ``tolerance``.
    Teleportation goes through a virtual *hub* node with a null ID, so each iteration is one join and one sum.
    """
    if not 0 <= damping < 1 or tolerance < 1e-14:
        raise ValueError(
            "The damping must lie in [0, 1), and the tolerance above the error of doubles"
        )
    transitions = broadcast_if_small(
        materialize(_transition_probabilities(nodes, materialize(edges), damping))
    )
    ranks = transitions.filter("node IS NULL").selectExpr(
        "dst AS node", "share AS chance"
    )
    while True:
        previous_ranks = ranks
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            contributions = join_null_safe(ranks, transitions, ["node"]).groupBy(
                col("dst").alias("node")
            )
            ranks = contributions.agg(expr("sum(chance * share) AS chance"))
        ranks = materialize(ranks)
        if _distance(previous_ranks, ranks) <= tolerance:
            node_ranks = ranks.filter("node IS NOT NULL")
            return node_ranks.select(
                "node",
                (col("chance") / node_ranks.agg(F.sum("chance")).scalar()).alias(
                    "score"
                ),
            )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``dst``. Dangling nodes always teleport."""
    hub = lit(None).cast(nodes.schema["node"].dataType)
    outflows = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    edge_prob = damping * col("weight") / col("outflow")
    edge_transitions = edges.join(outflows, expr("src = node")).select(
        "node", "dst", edge_prob.alias("share")
    )
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping)
    to_hub = nodes.join(outflows, "node", "left").select("node", hub, teleport_prob)
    # The hub retains half its probability mass through a self-loop, so ranks converge instead of oscillating.
    from_hub = nodes.select(
        hub, "node", try_divide(lit(0.5), nodes.agg(count("*")).scalar())
    )
    hub_self_loop = nodes.limit(1).select(hub, hub, lit(0.5))
    return edge_transitions.union(to_hub).union(from_hub).union(hub_self_loop)


def _distance(before: DataFrame, after: DataFrame) -> float:
    deltas = (
        after.union(before.selectExpr("node", "-chance"))
        .groupBy("node")
        .agg(F.sum("chance").alias("shift"))
    )
    return deltas.agg(F.sum(F.abs("shift"))).first()[0] or 0.0
