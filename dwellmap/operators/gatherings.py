"""Gathering detection: consecutive hours in which a zone's user count is far above its baseline.

Collected lists and window partitions hold at most one entry per hour for a single zone, so their
size is bounded by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.operators.habits import filter_complete_reports
from dwellmap.primitives.scratch import materialize

_SECONDS_PER_HOUR = 3600


def gatherings(
    reports: DataFrame, min_factor: float = 2, min_excess: float = 3
) -> DataFrame:
    """Find runs of crowded hours per zone, with user counts overall and at the first peak.

    An hour's ``crowd`` is its distinct user count. The baseline (``usual``) is the median for that
    hour of day over all dates with reports in any zone. An hour is crowded if its count is at least
    ``min_factor`` times the baseline and at least ``min_excess`` above it.
    """
    hour = times.period_index("ts", _SECONDS_PER_HOUR).alias("hour")
    presences = materialize(
        filter_complete_reports(reports).select("zone_id", hour, "user_id").distinct()
    )
    hourly_counts = materialize(
        presences.groupBy("zone_id", "hour").agg(F.expr("count(*) AS crowd"))
    )
    threshold = F.greatest(F.col("usual") * min_factor, F.col("usual") + min_excess)
    run_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("zone_id").orderBy("hour")
    )
    crowded_hours = (
        _with_median_crowd(hourly_counts)
        .filter(F.col("crowd") >= threshold)
        .withColumn("run", run_id)
    )
    return (
        presences.join(crowded_hours, ["zone_id", "hour"])
        .groupBy("zone_id", "run")
        .agg(
            times.period_start(F.min("hour"), _SECONDS_PER_HOUR).alias("start_ts"),
            F.expr("int(max(hour) - min(hour) + 1) AS hours"),
            F.expr("count(DISTINCT user_id) AS users"),
            F.expr("max(crowd) AS peak_users"),
            F.expr("max_by(usual, struct(crowd, -hour)) AS usual_users"),
        )
        .drop("run")
    )


def _with_median_crowd(hourly_counts: DataFrame) -> DataFrame:
    """Add the median per zone and hour of day as ``usual``, counting dates with no row as zero."""
    num_dates = hourly_counts.selectExpr("hour DIV 24").distinct().count()
    observed_counts = F.collect_list("crowd").over(
        Window.partitionBy("zone_id", F.col("hour") % 24)
    )
    left_mid, right_mid = (
        f"coalesce(get(seen, {index}), 0)"
        for index in ((num_dates - 1) // 2, num_dates // 2)
    )
    with_sorted_counts = hourly_counts.withColumn(
        "seen", F.sort_array(observed_counts, asc=False)
    )
    return with_sorted_counts.withColumn(
        "usual", F.expr(f"({left_mid} + {right_mid}) / 2")
    ).drop("seen")
