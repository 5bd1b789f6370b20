"""Publish the scored zones as web map tiles, so that a phone loads only the visible area.

Each zoom level is clipped from the output of the previous one. A vertex is thus processed a few
times per zoom level rather than once per tile, and a large zone is soon spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import geometry
from dwellmap.functions.projection import EARTH_RADIUS
from dwellmap.operators.score_history import get_latest_scores
from dwellmap.operators.scores import cap_score
from dwellmap.operators.zones import get_zone_polygons
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize, scratch_scope
from dwellmap.sources.layout import KeyRanges
from dwellmap.sources.store import Store
from dwellmap.sources.tables import RINGS_TYPE, Table

SCORE_TILES = Table(
    "score_tiles",
    f"""tile_no bigint, zoom int, tile_x int, tile_y int, zone_id bigint, part_no int, name string,
    score double, rings {RINGS_TYPE}""",
    sorted_by="tile_no",
)
CITY_ZOOMS = range(8, 17)
_HALF_EARTH_CIRCUMFERENCE = math.pi * EARTH_RADIUS
_DEEPEST_ZOOM, _LEAST_AREA = 29, 1


def clip_to_tiles(polygons: DataFrame, zooms: Collection[int]) -> DataFrame:
    """Clip each row's ``rings`` to the tiles at the given zooms, keeping areas over a square metre.

    As in vector tiles, disjoint parts of a clipped polygon stay connected along the tile boundary.
    """
    if not zooms or not 0 <= min(zooms) <= max(zooms) <= _DEEPEST_ZOOM:
        raise ValueError(f"there must be zooms, all from 0 to {_DEEPEST_ZOOM}")
    levels = []
    fragments = polygons.filter("rings IS NOT NULL")
    for zoom in range(min(zooms), max(zooms) + 1):
        clipped = _clip_to_strips(
            _clip_to_strips(fragments, zoom, "x"), zoom, "y"
        ).withColumn("zoom", F.lit(zoom))
        above_min_area = clipped.filter(f"{geometry.area('rings')} > {_LEAST_AREA}")
        fragments = materialize(above_min_area.hint("rebalance"))
        if zoom in zooms:
            levels.append(fragments)
    return union_all_by_name(levels)


def publish_score_tiles(
    store: Store,
    zones: DataFrame,
    polygons: DataFrame,
    score_log: DataFrame,
    zooms: Collection[int] = CITY_ZOOMS,
) -> None:
    """Overwrite the published tiles. Each clipped polygon has its zone's name and latest score."""
    scored_zones = zones.join(get_latest_scores(score_log), "zone_id", "left")
    tile_no = _tile_number(
        *(F.col(name).cast("bigint") for name in ("zoom", "tile_x", "tile_y"))
    )
    with scratch_scope():
        zone_polygons = get_zone_polygons(zones, polygons).select(
            "osm_id", "part_no", "rings"
        )
        fragments = clip_to_tiles(zone_polygons, zooms)
        derived_columns = {"tile_no": tile_no, "score": cap_score(F.col("score"))}
        store.overwrite(
            SCORE_TILES,
            fragments.join(scored_zones, "osm_id").withColumns(derived_columns),
        )


def read_tile(store: Store, zoom: int, tile_x: int, tile_y: int) -> DataFrame:
    """Read one published tile, scanning only the directory and pages that contain it."""
    tile_no = _tile_number(zoom, tile_x, tile_y)
    return store.read(SCORE_TILES, keys=KeyRanges("tile_no", [(tile_no, tile_no)]))


def _tile_number[T](zoom: T, tile_x: T, tile_y: T) -> T:
    return (zoom * 2**_DEEPEST_ZOOM + tile_x) * 2**_DEEPEST_ZOOM + tile_y


def _clip_to_strips(polygons: DataFrame, zoom: int, axis: str) -> DataFrame:
    """Clip polygons to tile columns (indexed from the west) or rows (indexed from the north)."""
    tile_size = 2 * _HALF_EARTH_CIRCUMFERENCE / 2**zoom
    sign = {"x": 1, "y": -1}[axis]
    bounds = (f"array_{agg}(rings[0].{axis})" for agg in ("min", "max"))
    indices = (
        f"floor(({sign} * {bound} + {_HALF_EARTH_CIRCUMFERENCE}D) / {tile_size}D)"
        for bound in bounds
    )
    start, stop = (
        f"int(least(greatest({index}, 0), {2**zoom - 1}))" for index in indices
    )
    strip_bounds = [
        f"{sign} * ((tile_{axis} + {n}) * {tile_size}D - {_HALF_EARTH_CIRCUMFERENCE}D)"
        for n in (0, 1)
    ][::sign]
    # A generator stops Spark from inlining the clip expression into each later use of the rings.
    clip_expr = f"explode(array({geometry.clip_rings('rings', axis, 'low', 'high')}))"
    return (
        polygons.withColumn(
            f"tile_{axis}", F.expr(f"explode(sequence({start}, {stop}))")
        )
        .withColumns({"low": F.expr(strip_bounds[0]), "high": F.expr(strip_bounds[1])})
        .withColumn("rings", F.expr(clip_expr))
        .filter("size(rings) > 0")
        .drop("low", "high")
    )
