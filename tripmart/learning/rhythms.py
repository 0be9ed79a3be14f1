"""Clustering pickup zones by hourly demand profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, expr, lit, posexplode

from tripmart.execution import run_concurrently, materialize
from tripmart.operators.filters import filter_not_null

RESTARTS = 4


def cluster_zone_rhythms(
    fact: DataFrame, clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Return the cluster and distance to its centroid for each zone with at least ``min_trips`` pickups.

    A zone's profile is its share of pickups in each of the 24 hours. Clusters are numbered by lowest zone ID.
    """
    hourly_shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    profiles = materialize(
        filter_not_null(fact, "pickup_datetime")
        .groupBy("pu_location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pu_location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            expr(f"array({hourly_shares_sql}) AS profile"),
        )
        .filter(col("trip_count") >= min_trips)
        .orderBy("pu_location_id")
    )
    centroid = avg("share").over(Window.partitionBy("cluster", "hour"))
    return (
        _assign_clusters(profiles, clusters)
        .select(
            "pu_location_id",
            "trip_count",
            "cluster",
            posexplode("profile").alias("hour", "share"),
        )
        .withColumn("gap", col("share") - centroid)
        .groupBy("pu_location_id", "trip_count", col("cluster").alias("cluster_id"))
        .agg(expr("sqrt(sum(gap * gap)) AS centre_distance"))
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Run k-means to convergence from several seeds, preferring the most non-empty clusters, then the lowest cost."""
    k = profiles.select("profile").distinct().limit(clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=k, seed=seed, tol=0.0, maxIter=500, predictionCol="cluster")
        for seed in range(RESTARTS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    best = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )

    assigned = best.transform(features)
    cluster_order = sorted(
        assigned.groupBy("cluster").agg(F.min("pu_location_id")).collect(),
        key=lambda row: row[1],
    )
    cluster_id = (
        array_position(lit([row.cluster for row in cluster_order]), col("cluster")) - 1
    )
    return assigned.withColumn("cluster", cluster_id.cast("int"))
