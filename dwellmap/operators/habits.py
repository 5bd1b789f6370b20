"""Patterns in the reports: home zones, weekly activity profiles and device reporting quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.operators.stays import filter_traceable_reports, build_user_timeline
from dwellmap.primitives.timeline import RunningAggregate

HOURS_PER_WEEK = 168


def filter_complete_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null user, timestamp and zone."""
    return filter_traceable_reports(reports).filter("zone_id IS NOT NULL")


def infer_home_zones(reports: DataFrame) -> DataFrame:
    """Return each user's zone with the most night reports, and its ``share`` of their night reports."""
    per_zone = (
        filter_complete_reports(reports)
        .filter(times.is_night("ts"))
        .groupBy("user_id", "zone_id")
        .agg(
            F.expr("count(*) AS night_reports"),
            F.count_distinct(times.night_start_date("ts")).alias("nights"),
        )
    )
    per_user = per_zone.groupBy("user_id").agg(
        F.expr("min(struct(-night_reports, zone_id, night_reports, nights)) AS home"),
        F.expr("sum(night_reports) AS everywhere"),
    )
    return per_user.selectExpr(
        "user_id",
        "home.zone_id AS home_zone_id",
        "home.night_reports",
        "home.nights",
        "home.night_reports / everywhere AS share",
    )


def compute_weekly_profile(reports: DataFrame) -> DataFrame:
    """Count each zone's presences per hour of the week; a ``rush_factor`` of 1 is an average hour.

    A presence is a distinct combination of user, zone and clock hour.
    """
    presences = filter_complete_reports(reports).select(
        "zone_id",
        "user_id",
        times.date_of("ts").alias("day"),
        F.hour("ts").alias("hour_of_day"),
    )
    group_keys = ["zone_id", "weekday", "hour_of_day"]
    zone_total = F.sum("presences").over(Window.partitionBy("zone_id"))
    return (
        presences.withColumn("weekday", F.weekday("day") + 1)
        .groupBy(*group_keys, "user_id")
        .agg(F.expr("count(DISTINCT day) AS days"))
        .groupBy(*group_keys)
        .agg(F.expr("sum(days) AS presences"), F.expr("count(*) AS users"))
        .withColumn("rush_factor", F.col("presences") * HOURS_PER_WEEK / zone_total)
    )


def compute_reporting_quality(
    reports: DataFrame, short_gap: int = 450, long_gap: int = 3600
) -> DataFrame:
    """Count each user's zero, short and long gaps between reports, and their late-arriving reports.

    A report is late if one stored before it has a later timestamp. The exact median is cheap: Spark
    keeps a count per distinct gap, and a user's gaps sum to at most the length of the history.
    """

    def build_gap_column(window: WindowSpec) -> dict[str, Column]:
        return {"gap": times.seconds_between(F.lag("ts").over(window), F.col("ts"))}

    timeline = build_user_timeline(
        filter_traceable_reports(reports).select("id", "user_id", "ts")
    )
    timeline = timeline.with_neighbours(1, build_gap_column)
    timeline = timeline.with_running(
        first_stored=RunningAggregate("min", "id", backward=True)
    )
    return timeline.rows.groupBy("user_id").agg(
        F.expr("count(*) AS reports"),
        F.expr("count_if(gap = 0) AS zero_gaps"),
        F.expr(f"count_if(gap > 0 AND gap < {int(short_gap)}) AS short_gaps"),
        F.expr(f"count_if(gap > {int(long_gap)}) AS long_gaps"),
        F.expr("median(gap) AS median_gap"),
        F.expr("count_if(first_stored < id) AS late_reports"),
    )


def get_last_seen(reports: DataFrame) -> DataFrame:
    """Return ``ts``, ``id`` and ``zone_id`` of each user's latest complete report; supports streaming."""
    latest = F.expr("max(struct(ts, id, zone_id)) AS latest")
    return (
        filter_complete_reports(reports)
        .groupBy("user_id")
        .agg(latest)
        .select("user_id", "latest.*")
    )
