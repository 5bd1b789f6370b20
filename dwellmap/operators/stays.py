"""Stay detection: finding runs of consecutive reports from the same user and zone.

Each user's reports are ordered by ``ts`` (nulls first) and then ``id``. There are two definitions:

* *Stay reports* are the input to scoring. They ignore time gaps, and all erased users are treated
  as a single user.
* *Timed stays* are individual visits by known users, sessionized by an inactivity timeout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.primitives.timeline import Timeline
from dwellmap.rules import VisitRules

REPORT_ORDER = ["ts", "id"]


def filter_traceable_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null ``user_id`` and ``ts``."""
    return reports.filter("user_id IS NOT NULL AND ts IS NOT NULL")


def build_user_timeline(reports: DataFrame, within: Sequence[str] = ()) -> Timeline:
    """Build an ordered timeline of reports, partitioned by user and the ``within`` columns."""
    return Timeline(reports, ["user_id", *within], REPORT_ORDER)


def with_adjacent_reports(reports: DataFrame) -> DataFrame:
    """Add the zones of the previous and next two reports, and the previous and next timestamps."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_zone": F.lead("zone_id").over(window),
            "second_next_zone": F.lead("zone_id", 2).over(window),
            "prev_zone": F.lag("zone_id").over(window),
            "second_prev_zone": F.lag("zone_id", 2).over(window),
            "next_ts": F.lead("ts").over(window),
            "prev_ts": F.lag("ts").over(window),
        }

    timeline = build_user_timeline(reports.select("id", "user_id", "zone_id", "ts"))
    return timeline.with_neighbours(2, build_lag_lead_columns).rows


def stay_reports(
    reports: DataFrame, min_reports: int = 3, within: Sequence[str] = ()
) -> DataFrame:
    """Keep reports in same-zone runs of at least ``min_reports``. Null zones never form a run."""
    max_offset = min_reports - 1

    def compute_run_length(window: WindowSpec) -> dict[str, Column]:
        run_length = F.lit(1)
        for offset_fn in (F.lag, F.lead):
            match_count = F.lit(0)
            for offset in range(max_offset, 0, -1):
                is_same_zone = offset_fn("zone_id", offset).over(window) == F.col(
                    "zone_id"
                )
                match_count = F.when(is_same_zone, match_count + 1).otherwise(0)
            run_length = run_length + match_count
        return {"_run_length": run_length}

    with_run_length = (
        build_user_timeline(reports, within)
        .with_neighbours(max_offset, compute_run_length)
        .rows
    )
    return with_run_length.filter(
        f"zone_id IS NOT NULL AND _run_length > {max_offset}"
    ).drop("_run_length")


def stay_counts(
    reports: DataFrame, min_reports: int = 3, within: Sequence[str] = ()
) -> DataFrame:
    """Count ``stay_reports`` per user, ``within`` columns and zone, across all visits."""
    projected_reports = reports.select("id", "user_id", "zone_id", "ts", *within)
    return (
        stay_reports(projected_reports, min_reports, within)
        .groupBy("user_id", *within, "zone_id")
        .agg(F.expr("count(*) AS stay_reports"))
    )


def compute_stay_increments(reports: DataFrame, min_reports: int = 3) -> DataFrame:
    """Compute each report's increment (``gain``) to the running count of stay reports.

    The report at which a run reaches ``min_reports`` adds ``min_reports``, and each later report in
    the run adds 1. Reports that add nothing are omitted.
    """

    def compute_run_position(window: WindowSpec) -> dict[str, Column]:
        preceding_count = F.lit(0)
        for offset in range(min_reports, 0, -1):
            is_same_zone = F.lag("zone_id", offset).over(window) == F.col("zone_id")
            preceding_count = F.when(is_same_zone, preceding_count + 1).otherwise(0)
        return {"so_far": preceding_count + 1}

    timeline = build_user_timeline(reports.select("id", "user_id", "zone_id", "ts"))
    with_run_position = timeline.with_neighbours(min_reports, compute_run_position).rows
    return with_run_position.filter(
        f"zone_id IS NOT NULL AND so_far >= {min_reports}"
    ).selectExpr(
        "user_id", "zone_id", "ts", f"IF(so_far = {min_reports}, so_far, 1) AS gain"
    )


def compute_zone_runs(
    reports: DataFrame, max_gap_minutes: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Run-length encode the reports: one row per run of any length, including null zones.

    Columns: ``user_id``, ``within``, ``start_ts``, ``first_id``, ``zone_id``, ``end_ts``,
    ``reports``.
    """
    return merge_consecutive_runs(
        reports_to_runs(reports, within), max_gap_minutes, within
    )


def reports_to_runs(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Convert each report to a run of length 1."""
    return reports.selectExpr(
        "user_id",
        *within,
        "ts AS start_ts",
        "id AS first_id",
        "zone_id",
        "ts AS end_ts",
        "1L AS reports",
    )


def merge_consecutive_runs(
    runs: DataFrame, max_gap_minutes: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Merge each user's consecutive runs in the same zone, such as runs split at midnight."""

    def continues_previous_run(window: WindowSpec) -> Column:
        is_same_zone = F.col("zone_id").eqNullSafe(F.lag("zone_id").over(window))
        if max_gap_minutes is None:
            return is_same_zone
        gap = F.col("start_ts") - F.lag("end_ts").over(window)
        return is_same_zone & (gap <= times.minutes(max_gap_minutes))

    aggregations = {
        "zone_id": F.max("zone_id"),
        "end_ts": F.max("end_ts"),
        "reports": F.sum("reports"),
    }
    return Timeline(runs, ["user_id", *within], ["start_ts", "first_id"]).runs(
        continues_previous_run, aggregations
    )


def filter_stays(runs: DataFrame, min_reports: int = 3) -> DataFrame:
    """Keep runs with a non-null zone and at least ``min_reports`` reports."""
    return runs.filter(f"zone_id IS NOT NULL AND reports >= {int(min_reports)}")


def timed_stays(reports: DataFrame, rules: VisitRules = VisitRules()) -> DataFrame:
    """Return one row per visit, keyed by ``first_id``, with start, end, report count and duration."""
    runs = compute_zone_runs(filter_traceable_reports(reports), rules.max_gap_minutes)
    duration = times.seconds_between(F.col("start_ts"), F.col("end_ts"))
    return filter_stays(runs, rules.min_reports).select(
        "first_id",
        "user_id",
        "zone_id",
        "start_ts",
        "end_ts",
        "reports",
        duration.alias("seconds"),
    )
