"""Range join of reports to the bulletins (weather, traffic, etc.) in effect at the report time.

Joining on zone alone would compare every report in a busy zone with all of that zone's bulletins.
Instead, bulletins are split into hourly buckets and pruned to those that can supply the maximum
factor within each hour, and the join key is zone and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.primitives.relational import join_totals

_SECONDS_PER_HOUR = 3600
_ZONE_HOUR_KEYS = ["_hour", "zone_id"]
_MAX_PERIOD = 1 << 62
_IN_VALIDITY_WINDOW = "(ts < valid_from OR ts >= valid_to) IS NOT TRUE"


def filter_valid_bulletins(bulletins: DataFrame) -> DataFrame:
    """Keep bulletins that can match a report. A null ``valid_to`` means open-ended."""
    return bulletins.filter(
        """zone_id IS NOT NULL AND factor IS NOT NULL AND valid_from IS NOT NULL
        AND (valid_to IS NULL OR valid_to > valid_from)"""
    )


def with_max_factor(reports: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Add the maximum ``factor`` of each report's matching bulletins, or null if none match."""
    bucketed_reports = _with_hour(reports)
    return (
        join_totals(
            bucketed_reports,
            _split_bulletins_by_hour(bulletins, bucketed_reports, by=[]),
            _ZONE_HOUR_KEYS,
            "left",
        )
        .groupBy(*reports.columns)
        .agg(F.expr(f"max(IF({_IN_VALIDITY_WINDOW}, factor, NULL)) AS factor"))
    )


def get_max_factors_by_cause(reports: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Return the maximum ``factor`` per report and ``cause``, omitting unmatched reports."""
    bucketed_reports = _with_hour(reports)
    return (
        join_totals(
            bucketed_reports,
            _split_bulletins_by_hour(bulletins, bucketed_reports, by=["cause"]),
            _ZONE_HOUR_KEYS,
        )
        .filter(_IN_VALIDITY_WINDOW)
        .groupBy("id", "cause", "zone_id", "ts")
        .agg(F.expr("max(factor) AS factor"))
    )


def _with_hour(reports: DataFrame) -> DataFrame:
    return reports.withColumn("_hour", times.period_index("ts", _SECONDS_PER_HOUR))


def _split_bulletins_by_hour(
    bulletins: DataFrame, bucketed_reports: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split bulletins into the hourly buckets in which their zone has reports.

    Using only those hours bounds the expansion of open-ended bulletins. A validity bound is kept
    only if it falls inside the hour, so all bulletins spanning a full hour collapse into one row.
    Partial-hour bulletins are dropped unless their factor exceeds that row's.
    """
    spans_full_hour = F.expr("valid_from IS NULL AND valid_to IS NULL")
    hour_window = Window.partitionBy(*_ZONE_HOUR_KEYS, *by)
    return (
        _split_bulletins_by_day(bulletins, bucketed_reports)
        .withColumn("_hour", F.explode("hours"))
        .filter("_hour BETWEEN first_hour AND last_hour")
        .groupBy(
            *_ZONE_HOUR_KEYS,
            *by,
            F.expr("IF(_hour = first_hour, valid_from, NULL) AS valid_from"),
            F.expr("IF(_hour = last_hour, valid_to, NULL) AS valid_to"),
        )
        .agg(F.expr("max(factor) AS factor"))
        .withColumn(
            "floor", F.max(F.when(spans_full_hour, F.col("factor"))).over(hour_window)
        )
        .filter(spans_full_hour | F.expr("(factor <= floor) IS NOT TRUE"))
        .drop("floor")
    )


def _split_bulletins_by_day(
    bulletins: DataFrame, bucketed_reports: DataFrame
) -> DataFrame:
    """Explode bulletins into one row per valid ``day`` with reports, listing its report ``hours``."""
    report_days = (
        bucketed_reports.select(*_ZONE_HOUR_KEYS)
        .dropna()
        .distinct()
        .groupBy("zone_id", F.expr("_hour DIV 24 AS day"))
        .agg(F.expr("collect_list(_hour) AS hours"))
    )
    day_ranges = report_days.groupBy("zone_id").agg(
        F.expr("min(day) AS since"), F.expr("max(day) AS until")
    )
    intervals = filter_valid_bulletins(bulletins).withColumns(
        {
            "first_hour": times.period_index("valid_from", _SECONDS_PER_HOUR),
            "last_hour": F.coalesce(
                times.period_index("valid_to", _SECONDS_PER_HOUR), F.lit(_MAX_PERIOD)
            ),
        }
    )
    first_day = "greatest(first_hour DIV 24, since)"
    last_day = "least(last_hour DIV 24, until)"
    valid_days = F.expr(
        f"explode(IF({first_day} <= {last_day}, sequence({first_day}, {last_day}), NULL))"
    )
    daily_bulletins = join_totals(intervals, day_ranges, "zone_id").withColumn(
        "day", valid_days
    )
    return daily_bulletins.join(report_days.hint("merge"), ["zone_id", "day"])
