"""Assign reports to zones, buildings and outdoor areas using point-in-polygon joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions.projection import has_valid_position, project_reports
from dwellmap.functions.tags import is_building, is_outdoor, is_residential
from dwellmap.operators import buildings, landuse
from dwellmap.operators.zones import (
    join_to_zones,
    filter_small_zones,
    with_shape_key,
    get_zone_shapes,
)
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.rules import RatioRules, TagLists

# In priority order: a report inside several polygons gets the first matching class.
SURROUNDING_CLASSES = ["commercial", "house", "outdoor", "elsewhere"]


def with_containing_zones(
    points: DataFrame, zones: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Add an ``around`` array of the zones that contain each point, smallest first.

    Zones that share an OSM id are deduplicated to the lowest ``zone_id``.
    """
    deduplicated_zones = zones.groupBy(F.expr("osm_id AS zone_osm_id")).agg(
        F.expr("min(zone_id) AS zone_id")
    )
    sort_columns = [
        "zone_area IS NULL AS is_unmeasured",
        "zone_area",
        "zone_id",
        "zone_osm_id",
    ]
    shapes = get_zone_shapes(zones, polygons).join(deduplicated_zones, "zone_osm_id")
    return spatial.with_containing_polygons(
        points, shapes.selectExpr(*sort_columns, "rings"), "around"
    )


def locate_reports(
    reports: DataFrame, zones: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Add each report's smallest containing zone and a ``verdict`` on the zone set by the app.

    The verdict is ``no_position`` without valid coordinates, ``outside`` if no zone contains the
    report, ``filled`` if the app set no zone, ``confirmed`` if the app's zone contains the report,
    and ``moved`` otherwise.
    """
    verdict_expr = """CASE
        WHEN size(around) = 0 THEN 'outside'
        WHEN zone_id IS NULL THEN 'filled'
        WHEN array_contains(around.zone_osm_id, osm_id) THEN 'confirmed'
        ELSE 'moved' END"""
    report_columns = ["id", "user_id", "zone_id", "ts"]
    located = (
        with_containing_zones(project_reports(reports), zones, polygons)
        .join(zones.select("zone_id", "osm_id"), "zone_id", "left")
        .selectExpr(
            *report_columns,
            "get(around, 0).zone_id AS located_zone_id",
            f"{verdict_expr} AS verdict",
        )
    )
    unlocated = reports.filter(~has_valid_position()).selectExpr(
        *report_columns, "'no_position' AS verdict"
    )
    return union_all_by_name([located, unlocated])


def correct_report_zones(
    reports: DataFrame, zones: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Replace a missing or incorrect ``zone_id`` with the smallest zone containing the report."""
    zone_id_expr = (
        "IF(verdict IN ('filled', 'moved'), located_zone_id, zone_id) AS zone_id"
    )
    return locate_reports(reports, zones, polygons).selectExpr(
        "id", "user_id", zone_id_expr, "ts"
    )


def summarize_surroundings(
    reports: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    rules: RatioRules = RatioRules(),
) -> DataFrame:
    """Count each zone's reports by surrounding class and compute the weighted ``observed_ratio``."""
    tags = rules.tags
    positions, poi_counts = materialize_all(
        reports.sparkSession,
        lambda: project_reports(reports).select("zone_id", "x", "y"),
        lambda: buildings.poi_counts(
            polygons.filter(~is_residential(tags)), points, tags
        ),
    )
    commercial, house, outdoor, elsewhere = range(len(SURROUNDING_CLASSES))
    building_polygons = (
        with_shape_key(polygons.filter(is_building()))
        .join(poi_counts, "shape", "left")
        .selectExpr("rings", f"IF(poi_count > 0, {commercial}, {house}) AS kind")
    )
    outdoor_polygons = polygons.filter(is_outdoor(tags)).selectExpr(
        "rings", f"{outdoor} AS kind"
    )
    counts = (
        spatial.with_containing_polygons(
            positions, building_polygons.union(outdoor_polygons), "around"
        )
        .selectExpr("zone_id", f"coalesce(get(around, 0).kind, {elsewhere}) AS kind")
        .groupBy("zone_id")
        .agg(
            *(
                F.expr(f"count_if(kind = {i}) AS {name}")
                for i, name in enumerate(SURROUNDING_CLASSES)
            )
        )
    )
    ratio = landuse.weighted_ratio("outdoor", "commercial", "house", rules)
    return counts.withColumn("observed_ratio", ratio)


def rank_busiest_buildings(
    reports: DataFrame,
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    top_n: int = 5,
    tags: TagLists = TagLists(),
) -> DataFrame:
    """Return each small zone's ``top_n`` commercial buildings by distinct visitors, then reports."""
    classified_buildings = buildings.building_kinds(zones, polygons, points, tags)
    commercial_buildings = classified_buildings.filter("kind = 'commercial'").join(
        polygons, ["osm_id", "part_no"]
    )
    positions = project_reports(reports.filter("user_id IS NOT NULL")).select(
        "id", "user_id", "x", "y"
    )
    rank_window = Window.partitionBy("zone_osm_id").orderBy(
        F.desc("visitors"), F.desc("reports"), "osm_id"
    )
    ranked = (
        spatial.join_points_within(
            positions, commercial_buildings.select("zone_osm_id", "osm_id", "rings")
        )
        .groupBy("zone_osm_id", "osm_id", "user_id")
        .agg(F.expr("count(DISTINCT id) AS reports"))
        .groupBy("zone_osm_id", "osm_id")
        .agg(F.expr("count(*) AS visitors"), F.expr("sum(reports) AS reports"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
    )
    zone_rankings = join_to_zones(filter_small_zones(zones), ranked)
    return zone_rankings.select("zone_id", "rank_no", "osm_id", "visitors", "reports")
