"""Score queries over the reports and the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import (
    borders,
    estimates,
    habits,
    placement,
    score_history,
    scores,
    stays,
)
from dwellmap.plans.report_history import SAMPLED_USERS
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import DAILY_SCORES, MAX_SCORE, ScoreRules
from dwellmap.sources.parquet import load, load_tables
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    POLYGONS,
    REPORTS,
    SCORE_LOG,
    USER_REVIEWS,
    ZONE_EDGES,
    ZONE_FACTORS,
    ZONES,
)


def zone_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's exposure score from all stays and its stored ratio."""
    return scores.zone_scores(*load_tables(spark, folder, REPORTS, ZONES)).select(
        "zone_id", "score"
    )


def zone_scores_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's score from 0 to 10 over all stays, including every user's weight."""
    rules = ScoreRules(per_user=True, cap=MAX_SCORE)
    return scores.zone_scores(*load_tables(spark, folder, REPORTS, ZONES), rules).drop(
        "ratio"
    )


def daily_zone_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a score from 0 to 10 per zone and day, including every user's weight."""
    return scores.zone_scores(
        *load_tables(spark, folder, REPORTS, ZONES), DAILY_SCORES
    ).drop("ratio")


def stay_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stay weight for each user and zone."""
    return scores.with_stay_weights(stays.stay_counts(load(spark, folder, REPORTS)))


def zone_weight_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct weights summed in each zone's score, with a user count per weight."""
    histogram = scores.build_histogram_from_reports(load(spark, folder, REPORTS))
    return histogram.selectExpr("zone_id", "hundredths / 100 AS weight", "users")


def score_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute zone scores for sixteen combinations of the scoring parameters."""
    return scores.run_parameter_sweep(*load_tables(spark, folder, REPORTS, ZONES))


def scores_without_home(spark: SparkSession, folder: str) -> DataFrame:
    """Compute zone scores excluding each user's stays in their home zone."""
    reports, zones = load_tables(spark, folder, REPORTS, ZONES)
    return scores.compute_scores_excluding_residents(
        reports, zones, habits.infer_home_zones(reports)
    )


def scores_without_false_reporters(
    spark: SparkSession, folder: str, flagged: DataFrame | None = None
) -> DataFrame:
    """Compute the drop in each zone's score when the ``flagged`` users are excluded.

    Defaults to the users flagged by moderators.
    """
    if flagged is None:
        flagged = scores.get_flagged_users(load(spark, folder, USER_REVIEWS))
    return scores.compute_scores_excluding_users(
        *load_tables(spark, folder, REPORTS, ZONES), flagged
    )


def scores_with_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return scores before and after adjusting for rush hour, weather and other external factors."""
    return scores.compute_scores_with_factors(
        *load_tables(spark, folder, REPORTS, ZONES, ZONE_FACTORS)
    )


def scores_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute zone scores after using coordinates to correct missing or wrong report zones."""
    reports, zones, polygons = load_tables(spark, folder, REPORTS, ZONES, POLYGONS)
    corrected_reports = materialize(
        placement.correct_report_zones(reports, zones, polygons)
    )
    return scores.zone_scores(corrected_reports, zones).drop("ratio")


def rolled_up_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up scores to towns and provinces from their descendant zones."""
    reports, zones, edges = load_tables(spark, folder, REPORTS, ZONES, ZONE_EDGES)
    return scores.roll_up_scores(scores.zone_scores(reports, zones), zones, edges)


def sampled_scores(
    spark: SparkSession,
    folder: str,
    share: float = 0.1,
    seed: int = 1,
    store_path: str | None = None,
) -> DataFrame:
    """Estimate scores from a sample of users and write the sampled user IDs to the store."""
    reports, zones = load_tables(spark, folder, REPORTS, ZONES)
    sample = reports.filter(estimates.is_sampled_user(share, seed))
    store = Store.fresh(spark, "sample", store_path)
    store.overwrite(SAMPLED_USERS, sample.select("user_id").distinct())
    return estimates.estimate_scores_from_sample(sample, zones, share)


def score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's week-over-week score trend."""
    return score_history.compute_score_trends(load(spark, folder, SCORE_LOG))


def high_score_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each zone's streaks of consecutive high-scoring days."""
    return score_history.find_high_score_streaks(load(spark, folder, SCORE_LOG))


def top_zones_per_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-scoring zones per town or province for each logged day."""
    return score_history.rank_top_zones_per_parent(
        *load_tables(spark, folder, SCORE_LOG, ZONES, ZONE_EDGES)
    )


def user_daily_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's daily exposure from their stays and point-in-time zone scores."""
    reports, score_log = load_tables(spark, folder, REPORTS, SCORE_LOG)
    return score_history.compute_daily_exposure(stays.timed_stays(reports), score_log)


def hot_spot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of adjacent high-scoring zones for each day."""
    score_log, zones, polygons = load_tables(spark, folder, SCORE_LOG, ZONES, POLYGONS)
    return score_history.find_hot_spot_clusters(
        score_log, zones, borders.find_shared_borders(zones, polygons)
    )
