"""Classify buildings as houses or commercial and aggregate their areas per zone.

A building is a house unless it has no residential tag and contains a point of interest (POI). In
that case it is commercial, or skipped if another part of the same feature is a house in that zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions.tags import is_building, is_point_of_interest, is_residential
from dwellmap.operators.zones import (
    join_to_zones,
    filter_small_zones,
    with_shape_key,
    find_features_within_zones,
)
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.relational import join_totals
from dwellmap.rules import TagLists

_FEATURE_KEY = ["zone_osm_id", "osm_id"]


def select_poi_points(points: DataFrame, tags: TagLists = TagLists()) -> DataFrame:
    """Return the ``point_id``, ``x`` and ``y`` of each POI."""
    return points.filter(is_point_of_interest(tags)).selectExpr(
        "osm_id AS point_id", "x", "y"
    )


def poi_counts(
    polygons: DataFrame, points: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Count the POIs strictly inside each building ``shape``, omitting shapes that have none."""
    shapes = with_shape_key(polygons.filter(is_building())).select("shape", "rings")
    contained_pois = spatial.join_points_within(select_poi_points(points, tags), shapes)
    return contained_pois.groupBy("shape").agg(F.expr("count(*) AS poi_count"))


def join_buildings_to_pois(
    polygons: DataFrame, points: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Join each building to the distinct POIs inside it."""
    buildings = polygons.filter(is_building()).select("osm_id", "part_no", "rings")
    contained_pois = spatial.join_points_within(
        select_poi_points(points, tags).distinct(), buildings
    )
    return contained_pois.select("osm_id", "part_no", "point_id", "x", "y")


def count_building_pois(
    polygons: DataFrame, points: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Return every building with its ``poi_count``, which is 0 if it contains no POIs."""
    buildings = with_shape_key(polygons.filter(is_building()))
    with_counts = join_totals(
        buildings, poi_counts(polygons, points, tags), "shape", "left"
    )
    return with_counts.drop("shape").fillna(0, ["poi_count"])


def building_kinds(
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    tags: TagLists = TagLists(),
) -> DataFrame:
    """Return the ``kind`` of each building in the small zones, per ``zone_osm_id``."""
    buildings = _get_zone_buildings(zones, polygons, points, tags)
    house_features = (
        buildings.filter("is_house")
        .selectExpr(*_FEATURE_KEY, "true AS has_house")
        .distinct()
    )
    kind_sql = "CASE WHEN is_house THEN 'house' WHEN has_house THEN 'skipped' ELSE 'commercial' END"
    flagged = join_totals(buildings, house_features, _FEATURE_KEY, "left")
    return flagged.selectExpr(
        *_FEATURE_KEY, "part_no", "way_area", f"{kind_sql} AS kind"
    )


def compute_indoor_areas(
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    tags: TagLists = TagLists(),
) -> DataFrame:
    """Return the ``aggregate_indoor_totals`` metrics for every small zone."""
    totals = aggregate_indoor_totals(_get_zone_buildings(zones, polygons, points, tags))
    zero_fill_columns = ["houses", "commercials", "house_total", "commercial_total"]
    return join_to_zones(filter_small_zones(zones), totals, "left").fillna(
        0, zero_fill_columns
    )


def select_buildings(
    zone_features: DataFrame, counts: DataFrame, tags: TagLists
) -> DataFrame:
    """Filter the output of ``find_features_within_zones`` to buildings and add ``is_house``.

    A building is a house if it has a residential tag or no row in ``counts`` (see ``poi_counts``).
    """
    with_counts = zone_features.filter(is_building()).join(counts, "shape", "left")
    return with_counts.withColumn(
        "is_house", is_residential(tags) | F.col("poi_count").isNull()
    )


def aggregate_indoor_totals(buildings: DataFrame) -> DataFrame:
    """Aggregate the count and area of houses and commercial buildings per ``zone_osm_id``.

    ``house_total`` and ``commercial_total`` are plain sums. ``house_area`` and ``commercial_area``
    are sums over the cross join of houses and commercial buildings, computed as total times count.
    """
    per_feature = buildings.groupBy(*_FEATURE_KEY).agg(
        F.expr("count_if(is_house) AS house_pieces"),
        F.expr("sum(way_area) FILTER (WHERE is_house) AS house_sum"),
        F.expr("count(*) AS pieces"),
        F.expr("sum(way_area) AS whole_sum"),
    )
    totals = per_feature.groupBy("zone_osm_id").agg(
        F.expr("sum(house_pieces) AS houses"),
        F.expr("sum(IF(house_pieces = 0, pieces, 0)) AS commercials"),
        F.expr("sum(house_sum) AS house_total"),
        F.expr("sum(whole_sum) FILTER (WHERE house_pieces = 0) AS commercial_total"),
    )
    return totals.selectExpr(
        "*",
        "house_total * nullif(commercials, 0) AS house_area",
        "commercial_total * nullif(houses, 0) AS commercial_area",
    )


def _get_zone_buildings(
    zones: DataFrame, polygons: DataFrame, points: DataFrame, tags: TagLists
) -> DataFrame:
    zone_features, counts = materialize_all(
        polygons.sparkSession,
        lambda: find_features_within_zones(
            filter_small_zones(zones), polygons, polygons.filter(is_building())
        ),
        lambda: poi_counts(polygons.filter(~is_residential(tags)), points, tags),
    )
    return select_buildings(zone_features, counts, tags)
