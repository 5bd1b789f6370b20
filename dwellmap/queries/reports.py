"""Queries that read only the reports table: stays, habits, movement, crowding and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import (
    contacts,
    crowding,
    estimates,
    habits,
    movement,
    places,
    stays,
)
from dwellmap.operators.gatherings import gatherings
from dwellmap.operators.tracks import resample_tracks
from dwellmap.sources.parquet import load
from dwellmap.sources.store import Store
from dwellmap.sources.tables import REPORTS, Table, partition_by_date

VISITOR_SKETCHES = Table(
    "visitor_sketches",
    "zone_id bigint, report_date date, reports bigint, visitors binary",
    partition_by_date("report_date", "report_date"),
)


def report_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report with the zones and timestamps of the user's adjacent reports."""
    return stays.with_adjacent_reports(load(spark, folder, REPORTS))


def stay_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports that belong to a stay, excluding those sent in transit."""
    return stays.stay_reports(
        load(spark, folder, REPORTS).select("id", "user_id", "zone_id", "ts")
    )


def resample_report_tracks(
    spark: SparkSession, folder: str, max_gap_minutes: int = 60
) -> DataFrame:
    """Resample each user's zone and position to 15-minute intervals, interpolating short gaps."""
    return resample_tracks(
        load(spark, folder, REPORTS), max_gap_minutes=max_gap_minutes
    )


def timed_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize reports into stays with start and end timestamps."""
    return stays.timed_stays(load(spark, folder, REPORTS))


def user_home_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each user's home zone from their nighttime reports."""
    return habits.infer_home_zones(load(spark, folder, REPORTS))


def user_frequent_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's home and other frequently visited places."""
    return places.find_frequent_places(load(spark, folder, REPORTS))


def zone_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's activity profile by weekday and hour."""
    return habits.compute_weekly_profile(load(spark, folder, REPORTS))


def reporting_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how closely each user's reports follow the expected 15-minute interval."""
    return habits.compute_reporting_quality(load(spark, folder, REPORTS))


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count moves and users for each origin-destination pair of zones."""
    return movement.aggregate_zone_flows(
        movement.detect_moves(load(spark, folder, REPORTS))
    )


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's centrality in the movement graph."""
    return movement.flow_rank(movement.detect_moves(load(spark, folder, REPORTS)))


def peak_crowding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum number of concurrent stays in each zone."""
    return crowding.compute_peak_crowding(timed_stays(spark, folder))


def detect_gatherings(
    spark: SparkSession, folder: str, min_factor: float = 2, min_excess: float = 3
) -> DataFrame:
    """Find runs of hours in which a zone's user count far exceeds its hour-of-day baseline."""
    return gatherings(load(spark, folder, REPORTS), min_factor, min_excess)


def stay_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each stay's overlap with other users' stays in the same zone."""
    return crowding.compute_stay_overlaps(timed_stays(spark, folder))


def exposure_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace potential exposures from the busiest zone, with each user's earliest exposure time."""
    return crowding.trace_exposure_chains(timed_stays(spark, folder))


def close_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of users who were repeatedly in close proximity."""
    return contacts.find_close_contacts(load(spark, folder, REPORTS))


def contact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of the close-contact graph, such as households and workplaces."""
    return contacts.build_contact_groups(close_contacts(spark, folder))


def approx_zone_visitors(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Estimate each zone's distinct visitors over the trailing week from stored daily sketches."""
    store = Store.fresh(spark, "sketches", store_path)
    store.overwrite(
        VISITOR_SKETCHES, estimates.build_visitor_sketches(load(spark, folder, REPORTS))
    )
    return estimates.estimate_trailing_visitors(store.read(VISITOR_SKETCHES))


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate stay duration quantiles for each zone."""
    return estimates.estimate_stay_quantiles(timed_stays(spark, folder))


def approx_busy_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which grid cells have the most reports."""
    return estimates.find_hotspots(load(spark, folder, REPORTS))
