"""Deduplicate the score log to one score per zone and day, and derive time-series metrics from it.

Time-series windows are partitioned by zone, so their size is bounded by the log's number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.operators.scores import cap_score
from dwellmap.operators.zones import filter_small_zones, get_valid_links
from dwellmap.primitives import graph
from dwellmap.primitives.relational import join_totals, union_all_by_name
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import HIGH_SCORE_THRESHOLD

_IS_COMPLETE = "zone_id IS NOT NULL AND score_date IS NOT NULL AND score IS NOT NULL"


def get_daily_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest non-null ``score`` logged for each zone and ``score_date``."""
    complete_rows = score_log.filter(_IS_COMPLETE)
    return complete_rows.groupBy("zone_id", "score_date").agg(
        F.expr("max_by(score, log_id) AS score")
    )


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return each zone's most recent daily score and its date."""
    latest = F.expr("max(struct(score_date, log_id, score)) AS latest")
    latest_per_zone = score_log.filter(_IS_COMPLETE).groupBy("zone_id").agg(latest)
    return latest_per_zone.select("zone_id", "latest.score", "latest.score_date")


def compute_score_trends(score_log: DataFrame, days: int = 7) -> DataFrame:
    """Return daily scores with rolling means over the last ``days`` days and the period before."""
    zone_window = Window.partitionBy("zone_id").orderBy("day_no")
    current_window = zone_window.rangeBetween(1 - days, 0)
    prior_window = zone_window.rangeBetween(1 - 2 * days, -days)
    return (
        get_daily_scores(score_log)
        .withColumn("day_no", F.unix_date("score_date"))
        .select(
            "zone_id",
            "score_date",
            "score",
            F.count("score").over(current_window).alias("week_days"),
            F.avg("score").over(current_window).alias("week_mean"),
            F.avg("score").over(prior_window).alias("prior_mean"),
        )
        .withColumn("growth", F.try_divide("week_mean", "prior_mean"))
    )


def find_high_score_streaks(
    score_log: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find each zone's runs of at least ``min_days`` consecutive days at or above ``threshold``."""
    # Gaps and islands: the day number minus the row number is constant across consecutive days.
    row_no = F.row_number().over(Window.partitionBy("zone_id").orderBy("score_date"))
    return (
        get_daily_scores(score_log)
        .filter(F.col("score") >= threshold)
        .withColumn("spell", F.unix_date("score_date") - row_no)
        .groupBy("zone_id", "spell")
        .agg(
            F.expr("min(score_date) AS start_date"),
            F.expr("max(score_date) AS end_date"),
            F.expr("int(count(*)) AS days"),
            F.expr("max(score) AS peak_score"),
            F.expr("min_by(score_date, struct(-score, score_date)) AS peak_date"),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def rank_top_zones_per_parent(
    score_log: DataFrame, zones: DataFrame, edges: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` highest-scoring child zones for each parent zone and logged day."""
    rank_window = Window.partitionBy("parent_id", "score_date").orderBy(
        F.desc("score"), "zone_id"
    )
    return (
        get_valid_links(edges, zones)
        .withColumnRenamed("child_id", "zone_id")
        .join(get_daily_scores(score_log), "zone_id")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(zones.select("zone_id", "name"), "zone_id")
        .select("parent_id", "score_date", "rank_no", "zone_id", "name", "score")
    )


def compute_daily_exposure(timed_stays: DataFrame, score_log: DataFrame) -> DataFrame:
    """Sum stay hours per user and day, weighted by each zone's latest score as of that day."""
    visits = materialize(
        timed_stays.select(
            "user_id", "zone_id", times.date_of("start_ts").alias("day"), "seconds"
        )
    )
    # As-of join on distinct days: union the visited and scored days, then forward-fill the score.
    scored_days = get_daily_scores(score_log).withColumnRenamed("score_date", "day")
    as_of_window = Window.partitionBy("zone_id").orderBy("day")
    as_of_scores = (
        union_all_by_name([visits.select("zone_id", "day"), scored_days])
        .groupBy("zone_id", "day")
        .agg(cap_score(F.max("score")).alias("score"))
        .withColumn("score", F.last("score", ignorenulls=True).over(as_of_window))
    )
    return (
        visits.join(as_of_scores, ["zone_id", "day"])
        .groupBy("user_id", F.expr("day AS stay_date"))
        .agg(
            F.expr("count(*) AS stays"),
            F.expr("count(score) AS scored_stays"),
            F.expr("coalesce(sum(score * (seconds / 3600)), 0D) AS exposure"),
            F.expr("max(score) AS worst_score"),
        )
    )


def find_hot_spot_clusters(
    score_log: DataFrame,
    zones: DataFrame,
    borders: DataFrame,
    threshold: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Cluster each day's high-scoring small zones by adjacency, as given by ``find_shared_borders``.

    Zones that share an OSM id have the same neighbours, so the graph has one node per OSM id,
    identified by its lowest high-scoring ``zone_id``. Duplicate zones with no high-scoring
    neighbour remain separate clusters.
    """
    high_score_zones = materialize(
        get_daily_scores(score_log)
        .filter(F.col("score") >= threshold)
        .join(filter_small_zones(zones).select("zone_id", "osm_id"), "zone_id")
    )
    nodes = high_score_zones.groupBy("score_date", "osm_id").agg(
        F.expr("min(zone_id) AS node")
    )
    links = borders.join(nodes.toDF("score_date", "osm_a", "source"), "osm_a").join(
        nodes.toDF("score_date", "osm_b", "target"), ["score_date", "osm_b"]
    )
    components = graph.connected_components(links, ["score_date"]).join(
        nodes, ["score_date", "node"]
    )
    members = high_score_zones.join(
        components, ["score_date", "osm_id"], "left"
    ).withColumn("cluster_id", F.coalesce("component", "zone_id"))
    clusters = members.groupBy("score_date", "cluster_id").agg(
        F.expr("count(*) AS cluster_size"), F.expr("max(score) AS peak_score")
    )
    return join_totals(members, clusters, ["score_date", "cluster_id"]).select(
        "score_date", "zone_id", "cluster_id", "cluster_size", "peak_score"
    )
