"""Compute each zone's outdoor area without double-counting nested features (a playground in a park).

Only full containment counts as nesting, and it is evaluated per zone: a park that crosses a zone's
border does not belong to that zone, so it does not exclude any features there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions.tags import is_outdoor
from dwellmap.operators.zones import (
    filter_near_zones,
    join_to_zones,
    filter_small_zones,
    with_shape_key,
    find_features_within_zones,
)
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.relational import join_totals
from dwellmap.rules import TagLists

_FEATURE_KEYS = ["zone_osm_id", "osm_id"]
_SHAPE_KEYS = ["zone_osm_id", "shape"]
# Grid level sized for a large park. Adding a finer level would replicate each arc once more.
_PARK_GRID_LEVEL = 1


def find_nested_shapes(polygons: DataFrame) -> DataFrame:
    """Return pairs of a ``shape`` and a containing ``outer_shape`` with a different stored area.

    Duplicate shapes enter the join only once, so a park imported a thousand times is one row.
    """
    inner = with_shape_key(polygons).select("shape", "way_area", "rings")
    outer = inner.toDF("outer_shape", "outer_area", "rings")
    pairs = spatial.join_polygons_within(
        inner, outer, "way_area != outer_area", min_level=_PARK_GRID_LEVEL
    )
    return pairs.select("shape", "outer_shape")


def compute_outdoor_areas(
    zones: DataFrame, polygons: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Return the ``aggregate_outdoor_totals`` result for every small zone."""
    totals = aggregate_outdoor_totals(
        *_get_outdoor_features_and_nesting(zones, polygons, tags)
    )
    return join_to_zones(filter_small_zones(zones), totals, "left").fillna(
        0, ["features"]
    )


def find_outermost_features(
    zones: DataFrame, polygons: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Return each small zone's outermost outdoor features, with the area of their largest part."""
    return join_to_zones(
        filter_small_zones(zones),
        _filter_outermost(*_get_outdoor_features_and_nesting(zones, polygons, tags)),
    )


def find_nested_pairs(
    zones: DataFrame, polygons: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Return parent-child pairs of outdoor features per small zone, with a null child if none."""
    outdoor, nested = _get_outdoor_features_and_nesting(zones, polygons, tags)
    parent_keys = ["zone_osm_id", "parent_osm_id", "parent_part_no"]
    parents = outdoor.select(*_FEATURE_KEYS, "part_no", "way_area", "shape")
    parents = parents.toDF(*parent_keys, "parent_area", "outer_shape")
    children = outdoor.selectExpr(
        *_SHAPE_KEYS, "osm_id AS child_osm_id", "part_no AS child_part_no"
    )
    pairs = (
        parents.join(nested, "outer_shape")
        .join(children, _SHAPE_KEYS)
        .filter("parent_osm_id != child_osm_id")
        .select(*parent_keys, "child_osm_id", "child_part_no")
    )
    return join_to_zones(
        filter_small_zones(zones),
        parents.drop("outer_shape").join(pairs, parent_keys, "left"),
    )


def compute_outdoor_nesting(
    zones: DataFrame, polygons: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Return each small zone's outdoor features with their ``containers`` and ``nested`` counts."""
    outdoor, nested = _get_outdoor_features_and_nesting(zones, polygons, tags)
    zone_counts = _count_containers_and_nested(outdoor, nested, ["zone_osm_id"]).toDF(
        *_SHAPE_KEYS, "around", "inside"
    )
    self_counts = _count_containers_and_nested(outdoor, nested, _FEATURE_KEYS).toDF(
        *_FEATURE_KEYS, "shape", "own_around", "own_inside"
    )
    outermost = _filter_outermost(outdoor, nested).selectExpr(
        *_FEATURE_KEYS, "true AS is_outermost"
    )
    # Containment between parts of the same feature is not nesting, so subtract those pairs.
    nesting_counts = (
        join_totals(outdoor, zone_counts, _SHAPE_KEYS, "left")
        .join(self_counts, [*_FEATURE_KEYS, "shape"], "left")
        .transform(join_totals, outermost, _FEATURE_KEYS, "left")
        .selectExpr(
            *_FEATURE_KEYS,
            "part_no",
            "coalesce(around, 0) - coalesce(own_around, 0) AS containers",
            "coalesce(inside, 0) - coalesce(own_inside, 0) AS nested",
            "is_outermost IS TRUE AS is_outermost",
        )
    )
    return join_to_zones(filter_small_zones(zones), nesting_counts)


def filter_outdoor_features(zone_features: DataFrame, tags: TagLists) -> DataFrame:
    """Filter ``find_features_within_zones`` output to outdoor features, excluding the zone itself."""
    return zone_features.filter(is_outdoor(tags)).filter("is_strict")


def aggregate_outdoor_totals(outdoor: DataFrame, nested: DataFrame) -> DataFrame:
    """Count the outermost ``features`` and sum their ``outdoor_area`` per ``zone_osm_id``."""
    grouped = _filter_outermost(outdoor, nested).groupBy("zone_osm_id")
    return grouped.agg(
        F.expr("count(*) AS features"), F.expr("sum(way_area) AS outdoor_area")
    )


def _get_outdoor_features_and_nesting(
    zones: DataFrame, polygons: DataFrame, tags: TagLists
) -> tuple[DataFrame, DataFrame]:
    small_zones = filter_small_zones(zones)
    outdoor = polygons.filter(is_outdoor(tags))
    zone_features, nested = materialize_all(
        polygons.sparkSession,
        lambda: find_features_within_zones(small_zones, polygons, outdoor),
        lambda: find_nested_shapes(filter_near_zones(small_zones, polygons, outdoor)),
    )
    return filter_outdoor_features(zone_features, tags), nested


def _filter_outermost(outdoor: DataFrame, nested: DataFrame) -> DataFrame:
    """Return the features that have no part inside another feature of the same zone.

    The minimum and maximum id of a shape's containers are enough to tell whether any container
    belongs to a different feature.
    """
    container_id_ranges = (
        outdoor.groupBy("zone_osm_id", F.expr("shape AS outer_shape"))
        .agg(F.expr("min(osm_id) AS lowest_id"), F.expr("max(osm_id) AS highest_id"))
        .join(nested, "outer_shape")
        .groupBy(*_SHAPE_KEYS)
        .agg(
            F.expr("min(lowest_id) AS lowest_id"),
            F.expr("max(highest_id) AS highest_id"),
        )
    )
    return (
        join_totals(outdoor, container_id_ranges, _SHAPE_KEYS, "left")
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.expr("max(way_area) AS way_area"),
            F.expr("bool_or(lowest_id != osm_id OR highest_id != osm_id) AS is_nested"),
        )
        .filter("is_nested IS NOT TRUE")
        .drop("is_nested")
    )


def _count_containers_and_nested(
    outdoor: DataFrame, nested: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Count each shape's containing and contained features with the same ``group_keys``."""
    shape_counts = outdoor.groupBy(*group_keys, "shape").agg(
        F.expr("count(*) AS copies")
    )
    unpivot_expr = "stack(2, shape, outer_copies, 0L, outer_shape, 0L, copies) AS (shape, around, inside)"
    return (
        shape_counts.join(nested, "shape")
        .join(
            shape_counts.toDF(*group_keys, "outer_shape", "outer_copies"),
            [*group_keys, "outer_shape"],
        )
        .selectExpr(*group_keys, unpivot_expr)
        .groupBy(*group_keys, "shape")
        .agg(F.sum("around"), F.sum("inside"))
    )
