"""All-pairs shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tripmart.execution import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``length`` from each ``src`` to every other reachable ``dst``, breaking ties by ``hops``.

    Each edge's ``weight`` must be a positive integer. Runs Bellman-Ford from all nodes at once. Each iteration
    extends only the paths found by the previous one, and the loop stops when no path is added or improved.
    """
    edges = materialize(edges.filter("src != dst"))
    next_hops = edges.selectExpr("src AS dst", "dst AS further", "weight")
    best_paths = edges.selectExpr(
        "src", "dst", "CAST(weight AS BIGINT) AS length", "1 AS hops"
    )
    hops = 1
    while not (frontier := best_paths.filter(col("hops") == hops)).isEmpty():
        extended_paths = frontier.join(next_hops, "dst").filter("src != further")
        best_paths = materialize(
            best_paths.union(
                extended_paths.selectExpr(
                    "src", "further", "length + weight", "hops + 1"
                )
            )
            .groupBy("src", "dst")
            .agg(F.min(struct("length", "hops")).alias("path"))
            .select("src", "dst", "path.*")
        )
        hops += 1
    return best_paths
