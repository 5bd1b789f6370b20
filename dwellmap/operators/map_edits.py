"""Parse map edits and determine which rows and zones they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import geojson, geometry
from dwellmap.functions.geometry import BoundingBox
from dwellmap.functions.strict_json import parse_object
from dwellmap.functions.tags import (
    is_building,
    is_admin_division,
    is_outdoor,
    is_point_of_interest,
)
from dwellmap.operators.buildings import select_poi_points
from dwellmap.operators.hierarchy import possible_parents, strictly_inside
from dwellmap.operators.zones import (
    get_zone_polygons,
    filter_small_zones,
    get_zone_shapes,
)
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import TagLists
from dwellmap.sources.tables import POINT_TAGS, POLYGON_TAGS, TAG_KEYS


def validate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate and parse changes, setting ``reason`` on invalid rows.

    Upserts also get one column per known tag, and either ``pieces`` (the rings of each polygon
    part) or ``x`` and ``y``.
    """
    tag_schema = ", ".join(f"`{key}` string" for key in TAG_KEYS.values())
    reason = """CASE
        WHEN layer IS NULL OR layer NOT IN ('polygon', 'point') THEN 'unknown layer'
        WHEN verb = 'delete' THEN NULL
        WHEN verb IS DISTINCT FROM 'upsert' THEN 'unknown verb'
        WHEN tags IS NOT NULL AND tagged IS NULL THEN 'tags are not a JSON object'
        WHEN pieces IS NULL AND spot IS NULL THEN 'geojson is not a well-formed ' || layer END"""

    def if_upsert(condition: str, value: str) -> str:
        return f"IF(verb = 'upsert' AND {condition}, {value}, NULL)"

    parsed = changes.distinct().withColumns(
        {
            "pieces": F.expr(if_upsert("layer = 'polygon'", geojson.pieces("geojson"))),
            "spot": F.expr(if_upsert("layer = 'point'", geojson.point("geojson"))),
            "tagged": F.expr(if_upsert("true", parse_object("tags", tag_schema))),
        }
    )
    tag_columns = (f"tagged.`{key}` AS {column}" for column, key in TAG_KEYS.items())
    return parsed.selectExpr(
        *changes.columns, "pieces", "spot.*", *tag_columns, f"{reason} AS reason"
    )


def compute_edit_geometry_stats(edits: DataFrame) -> DataFrame:
    """Compute each valid change's part count, vertex count, bounds and area; null for deletes."""
    positions = "IF(x IS NULL, flatten(flatten(pieces)), array(struct(x, y)))"
    area = (
        f"aggregate(pieces, 0D, (so_far, piece) -> so_far + {geometry.area('piece')})"
    )
    return edits.selectExpr("*", f"{positions} AS positions").selectExpr(
        "change_id",
        "IF(x IS NULL, array_size(pieces), 1) AS pieces",
        "array_size(positions) AS positions",
        *(
            f"array_{bound}(positions.{axis}) AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in "xy"
        ),
        f"IF(x IS NULL, {area}, 0D) AS area",
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` for each feature."""
    latest = F.expr(f"max_by(struct({', '.join(edits.columns)}), change_id) AS newest")
    return edits.groupBy("layer", "osm_id").agg(latest).select("newest.*")


def get_edited_ids(edits: DataFrame, layer: str) -> DataFrame:
    """Return the ``osm_id`` of every feature in ``layer`` that the edits upsert or delete."""
    return edits.filter(F.col("layer") == layer).select("osm_id")


def get_upserted_polygons(edits: DataFrame) -> DataFrame:
    """Return the upserted polygon rows, with ``way_area`` computed from each part's rings."""
    parts = edits.selectExpr("*", "posexplode(pieces) AS (part_no, rings)")
    return parts.selectExpr(
        "osm_id",
        "part_no",
        "rings",
        f"{geometry.area('rings')} AS way_area",
        *POLYGON_TAGS,
    )


def get_upserted_points(edits: DataFrame) -> DataFrame:
    """Return the upserted point rows."""
    return edits.filter("x IS NOT NULL").select("osm_id", "x", "y", *POINT_TAGS)


def find_affected_zones(
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    edits: DataFrame,
    tags: TagLists = TagLists(),
) -> DataFrame:
    """Find the small zones whose ratio the edits may change, given the pre-edit map.

    A zone is affected if it is edited directly, or if its bounding box intersects the old or new
    bounding box of an edited building, outdoor feature or point of interest (POI).
    """
    small_zones = filter_small_zones(zones)
    edited_ids = get_edited_ids(edits, "polygon")
    boxes = get_edited_feature_bounds(polygons, points, edits, tags)
    nearby_zones = spatial.join_intersecting_boxes(
        boxes, "box", _get_zone_bounds(small_zones, polygons), "frame"
    )
    return small_zones.join(
        edited_ids.union(nearby_zones.select("zone_osm_id")).distinct(),
        "osm_id",
        "left_semi",
    )


def get_edited_feature_bounds(
    polygons: DataFrame,
    points: DataFrame,
    edits: DataFrame,
    tags: TagLists = TagLists(),
) -> DataFrame:
    """Return the old and new bounding ``box`` of each edited building, outdoor feature and POI."""
    old_polygons = polygons.join(
        get_edited_ids(edits, "polygon"), "osm_id", "left_semi"
    )
    land_use_polygons = old_polygons.unionByName(get_upserted_polygons(edits)).filter(
        is_building() | is_outdoor(tags)
    )
    return (
        spatial.with_bounds(land_use_polygons, "box")
        .select("box")
        .union(get_edited_poi_bounds(points, edits, tags))
    )


def get_edited_poi_bounds(
    points: DataFrame, edits: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Return the old and new position of each edited POI as a bounding ``box``."""
    edited_points = points.join(get_edited_ids(edits, "point"), "osm_id", "left_semi")
    edited_points = edited_points.unionByName(get_upserted_points(edits)).filter(
        is_point_of_interest(tags)
    )
    return edited_points.dropna(subset=["x", "y"]).selectExpr(
        f"{BoundingBox.at('x', 'y').as_struct()} AS box"
    )


def get_nearby_features(
    outlines: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    tags: TagLists = TagLists(),
) -> list[DataFrame]:
    """Materialize the candidate polygons and POIs that could lie inside ``outlines``."""
    bounds = spatial.with_bounds(outlines, "frame")
    pois = points.filter(is_point_of_interest(tags))
    return materialize_all(
        outlines.sparkSession,
        lambda: _filter_by_first_vertex_region(polygons, bounds),
        lambda: spatial.filter_by_regions(pois, "x", "y", bounds, "frame"),
    )


def update_division_pairs(
    pairs: DataFrame,
    zones: DataFrame,
    polygons: DataFrame,
    edits: DataFrame,
    tags: TagLists = TagLists(),
) -> DataFrame:
    """Incrementally update ``hierarchy.division_pairs``, given the post-edit map.

    A pair can only change if its source or target is edited. Containment is therefore tested only
    for edited parents against nearby divisions, and for edited divisions against enclosing parents.
    """
    edited_ids = get_edited_ids(edits, "polygon")
    upserted_polygons = get_upserted_polygons(edits)
    shapes = materialize(
        get_zone_polygons(possible_parents(zones, polygons, tags), polygons)
    )
    edited_parents = shapes.join(edited_ids, "osm_id", "left_semi")
    edited_divisions = upserted_polygons.filter(is_admin_division(tags))

    def find_pairs_for_edited_parents() -> DataFrame:
        nearby_divisions = _filter_by_first_vertex_region(
            shapes.filter(is_admin_division(tags)), _get_zone_bounds(edited_ids, shapes)
        )
        return strictly_inside(edited_ids, edited_parents, nearby_divisions)

    def find_pairs_for_edited_divisions() -> DataFrame:
        boxes = spatial.with_bounds(edited_divisions, "box").select("box")
        candidates = spatial.join_intersecting_taller_boxes(
            boxes, "box", _get_zone_bounds(shapes, shapes), "frame"
        )
        enclosing_ids = candidates.filter(
            BoundingBox.of("frame").holds(BoundingBox.of("box"))
        ).selectExpr("zone_osm_id AS osm_id")
        return strictly_inside(
            materialize(enclosing_ids.distinct()), shapes, edited_divisions
        )

    for join_key in ("source", "target"):
        pairs = pairs.join(edited_ids.toDF(join_key), join_key, "left_anti")
    recomputed_pairs = materialize_all(
        zones.sparkSession,
        find_pairs_for_edited_parents,
        find_pairs_for_edited_divisions,
    )
    return union_all_by_name([pairs, *recomputed_pairs]).distinct()


def poi_count_changes(
    polygons: DataFrame,
    points_before: DataFrame,
    points_after: DataFrame,
    edits: DataFrame,
    tags: TagLists = TagLists(),
) -> DataFrame:
    """Compute the POI count delta (``gain``) for each building whose count the edits change.

    An unedited building's delta comes only from edited points. An upserted building starts from zero
    and counts all points inside it. Only features near the edits enter the exact spatial join.
    """
    old_points = points_before.join(
        get_edited_ids(edits, "point"), "osm_id", "left_semi"
    )
    removed_pois, added_pois, current_pois = (
        select_poi_points(points, tags).withColumn("points", F.lit(sign))
        for points, sign in (
            (old_points, -1),
            (get_upserted_points(edits), 1),
            (points_after, 1),
        )
    )
    poi_deltas = removed_pois.union(added_pois)
    upserted_buildings = get_upserted_polygons(edits).filter(is_building())
    unedited_buildings = polygons.filter(is_building()).join(
        get_edited_ids(edits, "polygon"), "osm_id", "left_anti"
    )

    def union_with_flag(old: DataFrame, new: DataFrame, flag_col: str) -> DataFrame:
        return old.withColumn(flag_col, F.lit(False)).unionByName(
            new.withColumn(flag_col, F.lit(True))
        )

    pois = union_with_flag(
        poi_deltas,
        spatial.filter_points_near(current_pois, upserted_buildings),
        "is_for_new",
    )
    buildings = union_with_flag(
        spatial.filter_polygons_near(unedited_buildings, poi_deltas),
        upserted_buildings,
        "is_new",
    )
    return (
        spatial.join_points_within(
            pois, buildings.select("osm_id", "part_no", "is_new", "rings")
        )
        .filter("is_new = is_for_new")
        .groupBy("osm_id", "part_no")
        .agg(F.expr("sum(points) AS gain"))
        .filter("gain != 0")
    )


def _get_zone_bounds(zones: DataFrame, polygons: DataFrame) -> DataFrame:
    return spatial.with_bounds(get_zone_shapes(zones, polygons), "frame").select(
        "zone_osm_id", "frame"
    )


def _filter_by_first_vertex_region(polygons: DataFrame, bounds: DataFrame) -> DataFrame:
    return spatial.filter_by_regions(
        polygons, "rings[0][0].x", "rings[0][0].y", bounds, "frame"
    )
