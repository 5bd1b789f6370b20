"""Approximate aggregations that use sketches and sampling to run in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.functions.projection import project_reports
from dwellmap.operators import scores, stays
from dwellmap.operators.habits import filter_complete_reports
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import ScoreRules
from dwellmap.session import get_shuffle_partitions

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def build_visitor_sketches(reports: DataFrame) -> DataFrame:
    """Compute the exact ``reports`` count and a HyperLogLog sketch of users per zone and date."""
    return (
        filter_complete_reports(reports)
        .groupBy("zone_id", times.date_of("ts").alias("report_date"))
        .agg(
            F.expr("count(*) AS reports"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("visitors"),
        )
    )


def estimate_trailing_visitors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users over a trailing window of ``days`` from ``build_visitor_sketches``."""
    # A union, even of a sketch with itself, makes the estimate independent of input order.
    estimate = "hll_sketch_estimate(hll_union(visitors, visitors))"
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("zone_id", F.expr("date_add(report_date, age) AS report_date"))
        .agg(
            F.expr("sum(reports) FILTER (WHERE age = 0) AS reports"),
            F.expr("hll_union_agg(visitors) AS visitors"),
        )
        .filter("reports IS NOT NULL")
        .selectExpr("zone_id", "report_date", "reports", f"{estimate} AS week_visitors")
    )


def estimate_stay_quantiles(timed_stays: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 stay durations per zone, plus an overall row with a null zone."""
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        timed_stays.rollup("zone_id")
        .agg(F.expr("count(*) AS stays"), quantiles.alias("q"))
        .filter("stays > 0")
        .selectExpr("zone_id", "stays", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_hotspots(
    reports: DataFrame, cell_size: float = 250.0, min_share: float = 0.001
) -> DataFrame:
    """Find the grid cells containing roughly ``min_share`` or more of all reports with coordinates.

    A single pass builds fixed-size frequent-item sketches, whose count error is at most 10% of
    ``min_share`` of the reports. A threshold of 90% of ``min_share`` thus gives no false negatives.

    Each task builds one sketch. These are merged into one per shuffle partition, and their counts
    are then summed by cell, so no single task has to merge them all.
    """
    cell_x, cell_y = (f"floor({axis} / {float(cell_size)}D)" for axis in "xy")
    cells = project_reports(reports).selectExpr(
        f"shiftleft({cell_x}, 32) + {cell_y} + {1 << 31} AS square"
    )
    max_items_tracked = math.ceil(40 / min_share)
    bucket = F.spark_partition_id() % get_shuffle_partitions(reports.sparkSession)
    top_k = F.expr(
        f"approx_top_k(square, {max_items_tracked}, {max_items_tracked}) AS top"
    )
    sketches = materialize(
        cells.withColumn("lane", bucket)
        .groupBy("lane")
        .agg(F.expr("count(*) AS reports"), top_k)
    )
    total_reports = sketches.agg(F.sum("reports")).first()[0] or 0
    return (
        sketches.select(F.inline("top"))
        .groupBy("item")
        .agg(F.expr("sum(count) AS reports"))
        .filter(F.col("reports") >= 0.9 * min_share * total_reports)
        .selectExpr(
            "shiftright(item, 32) AS cell_x",
            f"pmod(item, {1 << 32}) - {1 << 31} AS cell_y",
            "reports",
        )
    )


def is_sampled_user(fraction: float, seed: int) -> Column:
    """Return a predicate that samples users with probability ``fraction``, deterministic per seed."""
    num_buckets = 1 << 30
    bucket = F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(num_buckets))
    return F.col("user_id").isNotNull() & (bucket < math.floor(fraction * num_buckets))


def estimate_scores_from_sample(
    sampled_reports: DataFrame,
    zones: DataFrame,
    fraction: float,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Extrapolate a score ``estimate`` for every rated zone from a sampled ``fraction`` of users."""
    weights = scores.with_stay_weights(
        stays.stay_counts(sampled_reports, rules.min_reports), rules
    )
    totals = weights.groupBy("zone_id").agg(
        F.expr("count(*) AS sampled_users"), F.expr("sum(weight) AS weights")
    )
    return (
        zones.filter("ratio IS NOT NULL")
        .join(totals, "zone_id", "left")
        .fillna(0, ["sampled_users", "weights"])
        .select(
            "zone_id",
            "sampled_users",
            (F.expr("ratio * weights") / fraction).alias("estimate"),
        )
    )
