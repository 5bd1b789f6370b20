"""Backfill the streaming jobs from input tables in several batches, restarting between batches.

``store_path`` sets where a job's new store is created. If omitted, an anonymous store is used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dwellmap.plans.rescoring import ZONE_SCORES
from dwellmap.sources.parquet import load, load_tables
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    MAP_CHANGES,
    POINTS,
    POLYGONS,
    REPORT_UPLOADS,
    REPORTS,
    SCORE_LOG,
    ZONE_FACTORS,
    ZONES,
    Table,
)
from dwellmap.streaming import feeds, presence, stays
from dwellmap.streaming.replay import Feed, replay

# SQL expression that orders each table's rows by arrival.
_ARRIVAL_ORDER = {
    REPORTS: "id",
    REPORT_UPLOADS: "timestamp(received_at)",
    ZONE_FACTORS: "timestamp(valid_from)",
    MAP_CHANGES: "timestamp(changed_at)",
}


def stream_upload_ingest(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Stream uploads and return the current version of each report."""
    store = _backfill(
        spark, folder, store_path, feeds.keep_current_reports, REPORT_UPLOADS
    )
    return store.read(feeds.CURRENT_REPORTS).drop("body")


def stream_zone_scores(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Stream reports and return each zone's all-time score."""
    job = partial(stays.keep_zone_scores, zones=load(spark, folder, ZONES))
    return _backfill(spark, folder, store_path, job, REPORTS).read(ZONE_SCORES)


def stream_daily_scores(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Stream reports and return daily scores from 0 to 10, updated for late-arriving reports."""
    job = partial(stays.keep_daily_scores, zones=load(spark, folder, ZONES))
    return _backfill(spark, folder, store_path, job, REPORTS).read(stays.DAY_SCORES)


def stream_timed_stays(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Sessionize reports into visits, extending, merging and splitting visits as reports arrive."""
    store = _backfill(spark, folder, store_path, stays.keep_timed_stays, REPORTS)
    return store.read(stays.TIMED_STAYS)


def stream_live_counts(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Stream reports and return the current user count for each zone."""
    store = _backfill(spark, folder, store_path, presence.keep_live_counts, REPORTS)
    return store.read(presence.LIVE_COUNTS)


def stream_zone_occupancy(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Count reports and users per zone over a one-hour window that slides every 15 minutes."""
    store = _backfill(spark, folder, store_path, presence.keep_zone_occupancy, REPORTS)
    return store.read(presence.OCCUPANCY)


def stream_entry_alerts(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Return one alert per user, day and zone, for zones with a high score the previous day."""
    job = partial(presence.send_entry_alerts, score_log=load(spark, folder, SCORE_LOG))
    return _backfill(spark, folder, store_path, job, REPORTS).read(
        presence.ALERT_OUTBOX
    )


def stream_report_factors(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Join reports to the zone factors valid at report time, streaming both inputs."""
    store = _backfill(
        spark, folder, store_path, feeds.keep_report_factors, REPORTS, ZONE_FACTORS
    )
    return store.read(feeds.REPORT_FACTORS)


def stream_building_counts(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Stream map changes and return the number of points of interest in each building."""
    polygons, points = load_tables(spark, folder, POLYGONS, POINTS)
    job = partial(feeds.keep_building_counts, polygons=polygons, points=points)
    return _backfill(spark, folder, store_path, job, MAP_CHANGES).read(
        feeds.BUILDING_COUNTS
    )


def _backfill(
    spark: SparkSession,
    folder: str,
    store_path: str | None,
    job: Callable,
    *tables: Table,
) -> Store:
    sources = (
        Feed(table, load(spark, folder, table), _ARRIVAL_ORDER[table])
        for table in tables
    )
    return replay(spark, job, *sources, root=store_path)
