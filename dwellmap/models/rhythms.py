"""Cluster zones by their hourly activity profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.primitives.scratch import materialize

HOURS = range(24)


def build_hourly_profiles(reports: DataFrame, min_reports: int = 96) -> DataFrame:
    """Return the hourly report distribution and ``peak_hour`` of each zone with enough reports."""
    hourly_counts_sql = ", ".join(f"sum(IF(hour = {hour}, count, 0))" for hour in HOURS)
    return (
        reports.filter("zone_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("zone_id", F.hour("ts").alias("hour"))
        .count()
        .groupBy("zone_id")
        .agg(
            F.expr("sum(count) AS reports"),
            F.expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
        .filter(F.col("reports") >= min_reports)
        .selectExpr(
            "zone_id",
            "reports",
            "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "transform(by_hour, n -> n / reports) AS profile",
        )
    )


def cluster_rhythms(
    profiles: DataFrame, num_clusters: int = 4, num_starts: int = 5
) -> DataFrame:
    """Add each zone's k-means ``cluster`` and its ``distance`` from the cluster centroid.

    Keeps the best of ``num_starts`` runs, since a single run can converge to a poor local optimum.
    """
    dataset = materialize(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    k = dataset.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        clustered = dataset.withColumn("cluster", F.lit(0))
    else:
        estimators = [
            KMeans(k=k, seed=seed, predictionCol="cluster")
            for seed in range(num_starts)
        ]
        models = run_concurrently(
            dataset.sparkSession,
            *(partial(kmeans.fit, dataset) for kmeans in estimators),
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            dataset
        )
    mean_profile_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    centroids = clustered.groupBy("cluster").agg(
        F.expr(f"array({mean_profile_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of zones.
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "zone_id",
        "reports",
        "peak_hour",
        "cluster",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )
