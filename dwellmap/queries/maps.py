"""Spatial queries: containment, land use, zone hierarchy, borders and report locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import (
    audit,
    borders,
    buildings,
    cover,
    hierarchy,
    landuse,
    open_ground,
    outlines,
    overlay,
    placement,
    stays,
    venues,
)
from dwellmap.operators import zones as zoning
from dwellmap.operators.zones import join_to_zones, filter_small_zones
from dwellmap.rules import HIGH_SCORE_THRESHOLD, REPAIRED_TAGS, RatioRules, TagLists
from dwellmap.sources.parquet import load, load_tables
from dwellmap.sources.tables import (
    POINTS,
    POLYGONS,
    REPORTS,
    SCORE_LOG,
    ZONE_EDGES,
    ZONES,
)


def polygon_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each polygon's classes: building, home, outdoor area and administrative division."""
    return landuse.classify_polygons(load(spark, folder, POLYGONS))


def zone_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size and bounding box of each stored zone's geometry."""
    return zoning.compute_zone_geometry_stats(
        *load_tables(spark, folder, ZONES, POLYGONS)
    )


def polygons_within_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Find the polygons fully contained in each zone."""
    zones, polygons = load_tables(spark, folder, ZONES, POLYGONS)
    geometries = polygons.select("osm_id", "part_no", "way_area", "rings")
    contained = join_to_zones(
        zones, zoning.find_features_within_zones(zones, polygons, geometries)
    )
    return contained.select("zone_id", "osm_id", "part_no", "is_strict")


def building_points(spark: SparkSession, folder: str) -> DataFrame:
    """Join buildings to the points of interest they contain."""
    return buildings.join_buildings_to_pois(
        *load_tables(spark, folder, POLYGONS, POINTS)
    )


def building_poi_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points of interest inside each building."""
    poi_counts = buildings.count_building_pois(
        *load_tables(spark, folder, POLYGONS, POINTS)
    )
    return poi_counts.select("osm_id", "part_no", "poi_count")


def classify_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each building in a small zone as a house or a commercial building."""
    zones, polygons, points = load_tables(spark, folder, ZONES, POLYGONS, POINTS)
    return join_to_zones(
        filter_small_zones(zones), buildings.building_kinds(zones, polygons, points)
    )


def indoor_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each small zone's house and commercial areas, as plain totals and as ratio inputs."""
    return buildings.compute_indoor_areas(
        *load_tables(spark, folder, ZONES, POLYGONS, POINTS)
    )


def nested_outdoor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each small zone's outdoor features and how they are nested."""
    return open_ground.compute_outdoor_nesting(
        *load_tables(spark, folder, ZONES, POLYGONS)
    )


def nested_outdoor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of outdoor features in each small zone where one is nested in the other."""
    return open_ground.find_nested_pairs(*load_tables(spark, folder, ZONES, POLYGONS))


def outermost_outdoor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Find the outermost outdoor features, which make up each small zone's outdoor area."""
    return open_ground.find_outermost_features(
        *load_tables(spark, folder, ZONES, POLYGONS)
    )


def outdoor_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each small zone's outdoor area, excluding nested features."""
    return open_ground.compute_outdoor_areas(
        *load_tables(spark, folder, ZONES, POLYGONS)
    )


def zone_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each small zone's land-use ratio."""
    return landuse.zone_ratios(*load_tables(spark, folder, ZONES, POLYGONS, POINTS))


def zone_ratios_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each small zone's ratio from plain area totals, treating a missing class as 0."""
    tables = load_tables(spark, folder, ZONES, POLYGONS, POINTS)
    return landuse.zone_ratios(*tables, RatioRules(plain_areas=True))


def zone_ratios_custom_tags(
    spark: SparkSession, folder: str, tags: TagLists = REPAIRED_TAGS
) -> DataFrame:
    """Compare each small zone's ratio under the default and custom tag lists."""
    zones, polygons, points = load_tables(spark, folder, ZONES, POLYGONS, POINTS)
    area_variants = landuse.compute_class_areas(
        filter_small_zones(zones), polygons, points, TagLists(), tags
    )
    default_ratios, custom_ratios = (
        landuse.compute_ratios_from_areas(zones, areas) for areas in area_variants
    )
    return default_ratios.selectExpr("zone_id", "ratio AS default_ratio").join(
        custom_ratios.selectExpr("zone_id", "ratio AS custom_ratio"), "zone_id"
    )


def unrated_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Find the small zones whose ratio the map step cannot compute, and their missing inputs."""
    return landuse.find_unrated_zones(
        *load_tables(spark, folder, ZONES, POLYGONS, POINTS)
    )


def zone_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively find the administrative divisions inside the stored zones."""
    return hierarchy.zone_hierarchy(*load_tables(spark, folder, ZONES, POLYGONS))


def zone_link_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transitive closure of the stored zone links, exposing any cycles."""
    return zoning.compute_transitive_closure(
        *load_tables(spark, folder, ZONE_EDGES, ZONES)
    )


def zone_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of adjacent small zones with the length of their shared border."""
    return borders.build_zone_adjacency(*load_tables(spark, folder, ZONES, POLYGONS))


def simplify_zone_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify zone outlines with a tolerance of 25 metres."""
    return outlines.simplify_outlines(*load_tables(spark, folder, ZONES, POLYGONS))


def audit_polygon_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Find polygons whose stored area does not match their geometry."""
    return audit.find_polygon_area_problems(load(spark, folder, POLYGONS))


def overlapping_outdoor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find partially overlapping outdoor features and the area that the ratio double-counts."""
    return overlay.find_overlapping_outdoor_pairs(load(spark, folder, POLYGONS))


def outdoor_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area actually covered by outdoor features in each small zone."""
    return cover.compute_outdoor_cover(*load_tables(spark, folder, ZONES, POLYGONS))


def locate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each report's zone by its coordinates and compare it with the app-assigned zone."""
    located = placement.locate_reports(
        *load_tables(spark, folder, REPORTS, ZONES, POLYGONS)
    )
    return located.select("id", "located_zone_id", "verdict")


def stay_surroundings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each zone's stays by location type: house, commercial or outdoor."""
    reports, polygons, points = load_tables(spark, folder, REPORTS, POLYGONS, POINTS)
    return placement.summarize_surroundings(
        stays.stay_reports(reports), polygons, points
    )


def nearest_safer_venues(
    spark: SparkSession, folder: str, high: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """For each venue in a high-score zone, find the three nearest similar venues in safer zones.

    A zone is safer if its score does not count as high under the ``high`` threshold.
    """
    scored_venues = venues.get_scored_venues(
        *load_tables(spark, folder, POINTS, ZONES, POLYGONS, SCORE_LOG)
    )
    return venues.find_nearest_safer_venues(scored_venues, high)


def busiest_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most visited commercial buildings in each small zone."""
    return placement.rank_busiest_buildings(
        *load_tables(spark, folder, REPORTS, ZONES, POLYGONS, POINTS)
    )
