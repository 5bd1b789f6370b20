"""Exposure scores: the sum of a zone's visitor weights multiplied by its land-use ratio.

Weights are stored as integer hundredths, so sums are exact regardless of aggregation order. They
are pre-aggregated into a histogram of user counts per zone and weight. This reduces even the
busiest zone to a few hundred rows before the shuffle by zone, and lets incremental jobs add and
subtract counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.operators import stays
from dwellmap.operators.factors import with_max_factor
from dwellmap.operators.zones import get_valid_links
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import MAX_SCORE, ScoreRules


def weight_hundredths(min_reports: Column | int, exponent: Column | float) -> Column:
    """Return the weight ``(stay_reports - min_reports) ** exponent + 1`` in integer hundredths."""
    weight = F.pow(F.col("stay_reports") - min_reports, exponent) + 1
    return F.round(weight * 100).cast("bigint")


def cap_score(score: Column, cap: float | None = MAX_SCORE) -> Column:
    """Limit the score to ``cap``. Unlike ``least``, this preserves nulls."""
    return score if cap is None else F.when(score > cap, float(cap)).otherwise(score)


def with_stay_weights(
    stay_counts: DataFrame, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """Add a ``weight`` column to the output of ``stays.stay_counts``."""
    return stay_counts.withColumn(
        "weight", weight_hundredths(rules.min_reports, rules.exponent) / 100
    )


def build_weight_histogram(
    stay_counts: DataFrame, rules: ScoreRules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``users`` per zone, ``group_cols`` and weight in ``hundredths``."""
    weight = weight_hundredths(rules.min_reports, rules.exponent).alias("hundredths")
    return stay_counts.groupBy("zone_id", *group_cols, weight).agg(
        F.expr("count(*) AS users")
    )


def build_histogram_from_reports(
    reports: DataFrame, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """Build the weight histogram of all stays, per ``score_date`` if ``rules.daily`` is set."""
    group_cols = ["score_date"] if rules.daily else []
    if rules.daily:
        reports = reports.filter("ts IS NOT NULL").withColumn(
            "score_date", times.date_of("ts")
        )
    return build_weight_histogram(
        stays.stay_counts(reports, rules.min_reports, group_cols), rules, group_cols
    )


def compute_scores_from_histogram(
    histogram: DataFrame, zones: DataFrame, rules: ScoreRules
) -> DataFrame:
    """Compute ``users``, ``ratio`` and ``score`` per stored zone and any other histogram key."""
    key_cols = [
        name for name in histogram.columns if name not in ("hundredths", "users")
    ]
    totals = histogram.groupBy(*key_cols).agg(
        F.expr("sum(users) AS users"),
        F.expr(f"sum({_counted_weight(rules)}) AS hundredths"),
    )
    return _score_totals(totals, zones, rules.cap).select(
        *key_cols, "users", "ratio", "score"
    )


def zone_scores(
    reports: DataFrame, zones: DataFrame, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """Score every stored zone that has a stay, per ``score_date`` if ``rules.daily`` is set."""
    return compute_scores_from_histogram(
        build_histogram_from_reports(reports, rules), zones, rules
    )


def compute_scores_as_of(
    reports: DataFrame,
    zones: DataFrame,
    start_date: date,
    end_date: date,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Compute cumulative zone scores as of each ``score_date`` in an inclusive date range.

    Reports with a null timestamp are always included. Reports are sorted only once, regardless of
    the number of dates: each change in a user's weight emits a +1 histogram delta for the new
    weight and a -1 delta for the previous one.
    """
    if rules.daily or end_date < start_date:
        raise ValueError(
            "these scores can't be daily, and the period must not be empty"
        )
    reports_to_date = reports.filter(
        f"(CAST(ts AS DATE) > DATE '{end_date}') IS NOT TRUE"
    )
    day = F.greatest(times.date_of("ts"), F.lit(start_date)).alias("day")
    increments = (
        stays.compute_stay_increments(reports_to_date, rules.min_reports)
        .groupBy("user_id", "zone_id", day)
        .sum("gain")
    )
    user_zone_window = Window.partitionBy("user_id", "zone_id").orderBy("day")
    deltas = (
        increments.withColumn("stay_reports", F.sum("sum(gain)").over(user_zone_window))
        .withColumn("hundredths", weight_hundredths(rules.min_reports, rules.exponent))
        .withColumn("until", F.lead("day").over(user_zone_window))
        .selectExpr(
            "zone_id", "hundredths", "stack(2, day, 1, until, -1) AS (day, step)"
        )
        .filter("day IS NOT NULL")
        .groupBy("zone_id", "hundredths", "day")
        .agg(F.expr("sum(step) AS step"))
    )
    zone_weight_window = Window.partitionBy("zone_id", "hundredths").orderBy("day")
    histogram = (
        deltas.withColumn("users", F.sum("step").over(zone_weight_window))
        .withColumn(
            "end",
            F.coalesce(F.lead("day").over(zone_weight_window) - 1, F.lit(end_date)),
        )
        .filter("users > 0")
        .selectExpr(
            "zone_id",
            "explode(sequence(day, end)) AS score_date",
            "hundredths",
            "users",
        )
    )
    return compute_scores_from_histogram(histogram, zones, rules)


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def with_score_date(scores: DataFrame, run_date: date | None = None) -> DataFrame:
    """Select the score log columns, using ``run_date`` (default: today) if there is no date column."""
    if "score_date" not in scores.columns:
        scores = scores.withColumn(
            "score_date", F.lit(str(run_date or utc_today())).cast("date")
        )
    return scores.select("zone_id", "score", "score_date")


def run_parameter_sweep(
    reports: DataFrame,
    zones: DataFrame,
    thresholds: Sequence[int] = (2, 3, 4, 6),
    exponents: Sequence[float] = (0.25, 0.5),
) -> DataFrame:
    """Score zones for every threshold, exponent and ``per_user`` mode, sorting the reports once."""
    totals = compute_sweep_weights(reports, thresholds, exponents)
    return _score_totals(totals, zones, cap=None).select(
        "min_reports", "exponent", "per_user", "zone_id", "users", "score"
    )


def compute_sweep_weights(
    reports: DataFrame, thresholds: Sequence[int], exponents: Sequence[float]
) -> DataFrame:
    """Compute ``users`` and total weight in ``hundredths`` per zone and parameter combination."""
    thresholds, exponents = sorted(set(thresholds)), sorted(set(exponents))
    counts_by_threshold = (
        stays.filter_stays(stays.compute_zone_runs(reports), thresholds[0])
        .groupBy("user_id", "zone_id")
        .agg(
            *(
                F.expr(f"sum(reports) FILTER (WHERE reports >= {n}) AS from_{n}")
                for n in thresholds
            )
        )
    )
    param_grid_sql = ", ".join(
        f"named_struct('min_reports', {n}, 'exponent', {float(exponent)}D, 'stay_reports', from_{n})"
        for n, exponent in product(thresholds, exponents)
    )
    weight = weight_hundredths(F.col("min_reports"), F.col("exponent")).alias(
        "hundredths"
    )
    return (
        counts_by_threshold.selectExpr("zone_id", f"inline(array({param_grid_sql}))")
        .filter("stay_reports IS NOT NULL")
        .groupBy("min_reports", "exponent", "zone_id", weight)
        .count()
        .groupBy("min_reports", "exponent", "zone_id")
        .agg(
            F.expr("sum(count) AS users"),
            F.expr("sum(hundredths) AS once"),
            F.expr("sum(hundredths * count) AS each"),
        )
        .selectExpr("*", "stack(2, false, once, true, each) AS (per_user, hundredths)")
        .drop("once", "each")
    )


def compute_scores_excluding_residents(
    reports: DataFrame,
    zones: DataFrame,
    homes: DataFrame,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Score zones from ``visitors`` only, since ``residents`` at home add no new exposure."""
    home_flags = homes.selectExpr(
        "user_id", "home_zone_id AS zone_id", "true AS at_home"
    )
    stay_counts = stays.stay_counts(reports, rules.min_reports)
    histogram = build_weight_histogram(
        stay_counts.join(home_flags, ["user_id", "zone_id"], "left"), rules, ["at_home"]
    )
    totals = histogram.groupBy("zone_id").agg(
        F.expr("sum(IF(at_home, users, 0)) AS residents"),
        F.expr("sum(IF(at_home, 0, users)) AS visitors"),
        F.expr(f"sum(IF(at_home, 0, {_counted_weight(rules)})) AS hundredths"),
    )
    return _score_totals(totals, zones, rules.cap).select(
        "zone_id", "residents", "visitors", "score"
    )


def get_flagged_users(reviews: DataFrame) -> DataFrame:
    """Return the users whose latest decided review flags them for sending false reports."""
    decided_reviews = reviews.filter(
        "user_id IS NOT NULL AND verdict IN ('flagged', 'cleared')"
    )
    is_flagged = F.expr("max_by(verdict = 'flagged', review_id) AS is_flagged")
    return (
        decided_reviews.groupBy("user_id")
        .agg(is_flagged)
        .filter("is_flagged")
        .select("user_id")
    )


def compute_scores_excluding_users(
    reports: DataFrame,
    zones: DataFrame,
    flagged_users: DataFrame,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Compute each zone's score with and without ``flagged_users``.

    ``score`` includes all users, ``clean_score`` excludes the flagged ones, and ``fall`` is the
    difference. Stays are independent across users, so stay detection runs only once.
    """
    user_flags = flagged_users.selectExpr("user_id", "true AS is_flagged").distinct()
    stay_counts = stays.stay_counts(reports, rules.min_reports).join(
        user_flags, "user_id", "left"
    )
    histogram = build_weight_histogram(stay_counts, rules, ["is_flagged"])
    users_per_weight = histogram.groupBy("zone_id", "hundredths").agg(
        F.expr("sum(users) AS everyone"),
        F.expr("sum(IF(is_flagged, 0, users)) AS honest"),
    )

    def sum_weights(count_col: str) -> Column:
        return F.expr(
            f"sum(hundredths * {count_col if rules.per_user else f'least({count_col}, 1)'})"
        )

    totals = users_per_weight.groupBy("zone_id").agg(
        F.expr("sum(everyone) AS users"),
        F.expr("sum(everyone - honest) AS flagged_users"),
        sum_weights("everyone").alias("hundredths"),
        sum_weights("honest").alias("clean_hundredths"),
    )
    scores = _score_totals(totals, zones, rules.cap)
    scores = scores.withColumn("clean_score", _score("clean_hundredths", rules.cap))
    score_diff_sql = "round(score - clean_score, 2) AS fall"
    return scores.selectExpr(
        "zone_id", "users", "flagged_users", "score", "clean_score", score_diff_sql
    )


def compute_scores_with_factors(
    reports: DataFrame,
    zones: DataFrame,
    bulletins: DataFrame,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Compute each zone's unrounded score over all users, before and after external factors.

    A user's weight is multiplied by the mean factor of their stay reports in the zone. Each report
    uses the highest factor among the active bulletins, or 1 if there are none.
    """
    projected_reports = reports.select("id", "user_id", "zone_id", "ts")
    stay_reports = materialize(stays.stay_reports(projected_reports, rules.min_reports))
    stay_counts = (
        with_max_factor(stay_reports, bulletins)
        .groupBy("user_id", "zone_id")
        .agg(
            F.expr("count(*) AS stay_reports"),
            F.expr("avg(coalesce(factor, 1D)) AS factor"),
        )
    )
    return (
        with_stay_weights(stay_counts, rules)
        .groupBy("zone_id")
        .agg(F.expr("sum(weight) AS plain"), F.expr("sum(weight * factor) AS adjusted"))
        .join(zones, "zone_id")
        .selectExpr(
            "zone_id",
            "ratio * plain AS base_score",
            "ratio * adjusted AS adjusted_score",
        )
    )


def roll_up_scores(scores: DataFrame, zones: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate the scores of each parent zone's direct children."""
    child_scores = get_valid_links(edges, zones).join(
        scores.selectExpr("zone_id AS child_id", "score"), "child_id", "left"
    )
    score_desc_key = "IF(score IS NULL, NULL, struct(-score, child_id))"
    return child_scores.groupBy("parent_id").agg(
        F.expr("count(*) AS children"),
        F.expr("count(score) AS scored_children"),
        F.expr("avg(score) AS mean_score"),
        F.expr("max(score) AS max_score"),
        F.expr(f"min_by(child_id, {score_desc_key}) AS worst_zone_id"),
    )


def _counted_weight(rules: ScoreRules) -> str:
    return "hundredths * users" if rules.per_user else "hundredths"


def _score_totals(totals: DataFrame, zones: DataFrame, cap: float | None) -> DataFrame:
    """Convert summed ``hundredths`` to a score, dropping zones that are not in ``zones``."""
    totals_with_ratio = totals.join(zones.select("zone_id", "ratio"), "zone_id")
    return totals_with_ratio.withColumn("score", _score("hundredths", cap))


def _score(hundredths_col: str, cap: float | None) -> Column:
    return cap_score(F.expr(f"round({hundredths_col} * ratio) / 100"), cap)
