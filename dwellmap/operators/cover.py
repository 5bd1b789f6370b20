"""Exact outdoor area per zone: the union of outdoor polygons, clipped to the zone boundary.

Each zone is subdivided into tiles of a few edges, so the cost scales with the number of edges and
intersections, and a large zone is spread across many tasks. Each tile is split into horizontal
*slabs* at the y coordinate of every vertex and edge intersection. A running winding count along
each slab's midline (the scanline) gives the covered length. No edges intersect inside a slab, so
length times height is the exact area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions.tags import is_outdoor
from dwellmap.operators.zones import join_to_zones, filter_small_zones, get_zone_shapes
from dwellmap.primitives import spatial
from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize
from dwellmap.primitives.tiling import subdivide_into_tiles
from dwellmap.rules import TagLists

_TILE_KEY = ["zone_osm_id", "tile"]
_LINE_COLUMNS = ["low", "high", "x0", "lean"]


def compute_outdoor_cover(
    zones: DataFrame, polygons: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Compute ``covered_area`` for each small zone with a shape, rounded to a square millimetre."""
    zone_shapes = materialize(
        spatial.with_bounds(
            get_zone_shapes(filter_small_zones(zones), polygons), "zone_box"
        )
    )
    outdoor_shapes = _find_nearby_shapes(zone_shapes, polygons.filter(is_outdoor(tags)))
    tiles = subdivide_into_tiles(
        _edges(zone_shapes, outdoor_shapes), "zone_osm_id", ["grounds", "covers"]
    )
    crossings = _find_scanline_crossings(_extract_non_horizontal_edges(tiles))

    scanline_window = Window.partitionBy(*_TILE_KEY, "slab").orderBy("x")
    running_window = scanline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = crossings.select(
        "zone_osm_id",
        ((F.lead("x").over(scanline_window) - F.col("x")) * F.col("height")).alias(
            "area"
        ),
        F.sum("ground_step").over(running_window).alias("grounds"),
        F.sum("cover_step").over(running_window).alias("covers"),
    )
    areas = (
        segments.filter("grounds > 0 AND covers > 0")
        .select("zone_osm_id", "area")
        .union(zone_shapes.selectExpr("zone_osm_id", "0D AS area"))
        .groupBy("zone_osm_id")
        .agg(F.expr("round(sum(area), 6) AS covered_area"))
    )
    return join_to_zones(filter_small_zones(zones), areas)


def _find_nearby_shapes(zone_shapes: DataFrame, features: DataFrame) -> DataFrame:
    """Find, per zone, the distinct shapes of other features whose bounding boxes intersect its parts."""
    features_with_bounds = spatial.with_bounds(features, "box")
    keyed_shapes = features_with_bounds.select(
        "osm_id", "box", "rings", spatial.shape_key().alias("shape")
    )
    return (
        spatial.join_intersecting_boxes(
            keyed_shapes.drop("rings"), "box", zone_shapes.drop("rings"), "zone_box"
        )
        .filter("osm_id != zone_osm_id")
        .select("zone_osm_id", "shape")
        .distinct()
        .join(keyed_shapes.dropDuplicates(["shape"]).hint("merge"), "shape")
    )


def _edges(zone_shapes: DataFrame, outdoor_shapes: DataFrame) -> DataFrame:
    """Return zone and outdoor edges, relative to the zone's minimum corner to preserve precision."""
    outlines = zone_shapes.selectExpr(
        "zone_osm_id", "rings", "1L AS grounds", "0L AS covers"
    ).union(outdoor_shapes.selectExpr("zone_osm_id", "rings", "0L", "1L"))
    origins = zone_shapes.groupBy("zone_osm_id").agg(
        *(F.expr(f"min(zone_box.min_{axis}) AS {axis}0") for axis in "xy")
    )
    edges = spatial.explode_edges(
        join_totals(outlines, origins, "zone_osm_id"), oriented=True
    )
    endpoint_exprs = (
        f"edge.{axis}{end} - {axis}0 AS {axis}{end}" for end in (1, 2) for axis in "xy"
    )
    return edges.selectExpr("zone_osm_id", *endpoint_exprs, "grounds", "covers")


def _extract_non_horizontal_edges(tiles: DataFrame) -> DataFrame:
    """Return non-horizontal edges, each from (``x0``, ``low``) up to ``high`` with dx/dy as ``lean``.

    The step columns hold the change in winding count when the edge is crossed from left to right.
    Coincident edges are merged by summing their steps.
    """
    lines = tiles.filter("y1 != y2").selectExpr(
        *_TILE_KEY,
        "least(y1, y2) AS low",
        "greatest(y1, y2) AS high",
        "IF(y1 < y2, x1, x2) AS x0",
        "try_divide(x2 - x1, y2 - y1) AS lean",
        "IF(y2 < y1, grounds, -grounds) AS ground_step",
        "IF(y2 < y1, covers, -covers) AS cover_step",
    )
    # Spark would infer this filter for only some downstream branches, preventing shuffle reuse.
    lines = lines.filter("low IS NOT NULL AND high IS NOT NULL")
    step_sums = (F.sum(name).alias(name) for name in ("ground_step", "cover_step"))
    return (
        lines.groupBy(*_TILE_KEY, *_LINE_COLUMNS)
        .agg(*step_sums)
        .filter("ground_step != 0 OR cover_step != 0")
    )


def _slabs(edges: DataFrame) -> DataFrame:
    """Split each tile into slabs with lower bound ``slab`` and upper bound ``top``."""
    low = "greatest(a.low, b.low)"
    high = "least(a.high, b.high)"
    dx_low, dx_high = (f"({_x_at(y, 'a.')} - {_x_at(y, 'b.')})" for y in (low, high))
    left, right = (
        edges.select(*_TILE_KEY, F.struct(*_LINE_COLUMNS).alias(name)) for name in "ab"
    )
    intersects = f"{low} < {high} AND {dx_low} < 0 AND {dx_high} > 0"
    intersection_y = f"{low} + ({high} - {low}) * {dx_low} / ({dx_low} - {dx_high})"
    # An edge matched with itself in the self-join emits its endpoints, avoiding an extra shuffle.
    boundaries = (
        left.join(right.hint("merge"), _TILE_KEY)
        .filter(
            f"{intersects} OR {' AND '.join(f'a.{name} <=> b.{name}' for name in _LINE_COLUMNS)}"
        )
        .selectExpr(
            *_TILE_KEY,
            f"explode(IF({intersects}, array({intersection_y}), array(a.low, a.high))) AS slab",
        )
    )
    tile_window = Window.partitionBy(*_TILE_KEY).orderBy("slab")
    return boundaries.withColumn("top", F.lead("slab").over(tile_window)).filter(
        "slab < top"
    )


def _find_scanline_crossings(edges: DataFrame) -> DataFrame:
    """Find the points where each slab's midline crosses an edge."""
    spanning_edges = edges.join(_slabs(edges).hint("merge"), _TILE_KEY).filter(
        "low <= slab AND top <= high"
    )
    return spanning_edges.selectExpr(
        *_TILE_KEY,
        "slab",
        "top - slab AS height",
        f"{_x_at('(slab + top) / 2')} AS x",
        "ground_step",
        "cover_step",
    )


def _x_at(y: str, prefix: str = "") -> str:
    return f"({prefix}x0 + ({y} - {prefix}low) * {prefix}lean)"
