"""Machine learning queries. Predictions include the ground truth where it is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmap.models import false_reporters, forecast, land, next_zone, regions, rhythms
from dwellmap.operators import movement
from dwellmap.sources.parquet import load, load_tables
from dwellmap.sources.tables import (
    APP_USERS,
    POINTS,
    POLYGONS,
    REPORTS,
    SCORE_LOG,
    ZONES,
)


def forecast_zone_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each zone's scores for the last week of the log from the preceding weeks."""
    return forecast.backtest(load(spark, folder, SCORE_LOG))


def predict_building_use(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each building is commercial."""
    return land.predict_building_use(*load_tables(spark, folder, POLYGONS, POINTS))


def estimate_missing_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a ratio for every small zone that has a geometry."""
    return land.estimate_ratios(*load_tables(spark, folder, ZONES, POLYGONS, POINTS))


def predict_next_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the destination of each move in the last week from earlier moves."""
    reports = load(spark, folder, REPORTS)
    return next_zone.backtest(reports, movement.detect_moves(reports))


def cluster_zone_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster zones by hourly activity profile, e.g. into residential and business districts."""
    return rhythms.cluster_rhythms(
        rhythms.build_hourly_profiles(load(spark, folder, REPORTS))
    )


def mobility_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into regions so that most moves start and end in the same region."""
    return regions.build_mobility_regions(
        movement.build_flow_graph(movement.detect_moves(load(spark, folder, REPORTS)))
    )


def detect_false_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reporting user, flagging those who spam reports or spoof their location."""
    return false_reporters.detect_false_reporters(
        *load_tables(spark, folder, REPORTS, APP_USERS)
    )
