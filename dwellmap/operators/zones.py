"""Operators on stored zones: geometry, contained features and the parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.primitives import graph, spatial

# Grid level sized for a neighbourhood. Smaller zones are too sparse to need finer cells.
_ZONE_GRID_LEVEL = 1


def filter_small_zones(zones: DataFrame) -> DataFrame:
    """Keep the zones eligible for a land-use ratio: ``is_big`` is false, not null."""
    return zones.filter("NOT is_big")


def get_zone_polygons(zones: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the polygons of the given zones, without duplicating those shared by several zones."""
    return polygons.filter("rings IS NOT NULL").join(
        zones.select("osm_id"), "osm_id", "left_semi"
    )


def get_zone_shapes(zones: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return zone polygons as ``zone_osm_id``, ``zone_area`` and ``rings`` for containment joins."""
    zone_polygons = get_zone_polygons(zones, polygons)
    return zone_polygons.selectExpr(
        "osm_id AS zone_osm_id", "way_area AS zone_area", "rings"
    )


def filter_near_zones(
    zones: DataFrame, polygons: DataFrame, features: DataFrame
) -> DataFrame:
    """Prefilter ``features`` by zone region: a cheap superset of ``find_features_within_zones``."""
    polygon_bounds = spatial.with_bounds(polygons, "frame").select("osm_id", "frame")
    zone_bounds = polygon_bounds.join(zones.select("osm_id").distinct(), "osm_id")
    return spatial.filter_by_regions(
        features, "rings[0][0].x", "rings[0][0].y", zone_bounds, "frame"
    )


def join_to_zones(
    zones: DataFrame, shape_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join results computed once per ``zone_osm_id`` to every zone with that OSM id."""
    zone_ids = zones.selectExpr("zone_id", "osm_id AS zone_osm_id")
    return zone_ids.join(shape_results, "zone_osm_id", how).drop("zone_osm_id")


def with_shape_key(polygons: DataFrame) -> DataFrame:
    """Add a ``shape`` key that is equal for polygons with the same rings and stored area."""
    return polygons.withColumn("shape", spatial.shape_key("way_area"))


def find_features_within_zones(
    zones: DataFrame, polygons: DataFrame, features: DataFrame
) -> DataFrame:
    """Find the ``features`` fully contained in a single polygon of a zone, per ``zone_osm_id``.

    The output drops ``rings`` and ``name``, and adds a ``shape`` key and ``is_strict``, which is
    true if the containing polygon differs from the feature in both OSM id and stored area.
    Duplicate shapes are tested only once.
    """
    keyed_features = with_shape_key(features)
    feature_shapes = keyed_features.select("shape", "rings")
    zone_shapes = get_zone_shapes(zones, polygons)
    key_cols = ["shape", "zone_osm_id"]
    matches = spatial.join_polygons_within(
        feature_shapes, zone_shapes, by=key_cols, min_level=_ZONE_GRID_LEVEL
    )
    # A zone's polygons may overlap. Their min and max area show if any differs from the feature's.
    area_ranges = matches.groupBy(*key_cols).agg(
        F.expr("min(zone_area) AS least_area"), F.expr("max(zone_area) AS most_area")
    )
    is_strict = (
        "osm_id != zone_osm_id AND (way_area != least_area OR way_area != most_area)"
    )
    feature_attributes = keyed_features.drop("rings", "name")
    return feature_attributes.join(area_ranges, "shape").selectExpr(
        "zone_osm_id",
        *feature_attributes.columns,
        f"({is_strict}) IS TRUE AS is_strict",
    )


def compute_zone_geometry_stats(zones: DataFrame, polygons: DataFrame) -> DataFrame:
    """Compute each zone's polygon, hole and vertex counts, stored area and bounding box.

    ``pieces`` is the polygon count, and is 0 for zones without geometry.
    """
    geometry_stats = (
        spatial.with_bounds(get_zone_polygons(zones, polygons), "box")
        .groupBy(F.expr("osm_id AS zone_osm_id"))
        .agg(
            F.expr("count(*) AS pieces"),
            F.expr("sum(size(rings) - 1) AS holes"),
            F.expr("sum(size(flatten(rings)) - size(rings)) AS vertices"),
            F.expr("sum(way_area) AS way_area"),
            F.expr("min(box.min_x) AS min_x"),
            F.expr("min(box.min_y) AS min_y"),
            F.expr("max(box.max_x) AS max_x"),
            F.expr("max(box.max_y) AS max_y"),
        )
    )
    return join_to_zones(zones, geometry_stats, "left").fillna(
        0, ["pieces", "holes", "vertices"]
    )


def drop_dangling_links(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both exist in ``zones``."""
    for endpoint_col in ("parent_id", "child_id"):
        edges = edges.join(
            zones.selectExpr(f"zone_id AS {endpoint_col}"), endpoint_col, "left_semi"
        )
    return edges


def get_valid_links(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Return distinct ``parent_id``, ``child_id`` pairs, excluding self-loops and dangling edges."""
    valid_edges = drop_dangling_links(edges.filter("parent_id != child_id"), zones)
    return valid_edges.select("parent_id", "child_id").distinct()


def compute_transitive_closure(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every ancestor-descendant pair with its shortest path length and a cycle flag."""
    paths = graph.shortest_paths(get_valid_links(edges, zones).toDF("source", "target"))
    reverse_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS in_cycle"
    )
    return paths.join(reverse_paths, ["source", "target"], "left").selectExpr(
        "source AS ancestor_id",
        "target AS descendant_id",
        "hops",
        "in_cycle IS TRUE AS in_cycle",
    )
