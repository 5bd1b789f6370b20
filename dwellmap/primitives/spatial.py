"""Exact spatial joins, built from equi-joins on grid cells.

Containing polygons are split into short *chains* of edges, which are joined with the *windows*
(query boxes) around the candidate geometries. Aggregating by window and polygon gives a *patch*:
the few edges that intersect the window, plus a ray-crossing parity bit for all other edges. Most
patches have no edges and resolve a pair by parity alone, so a test against a large polygon costs
no more than one against a small polygon.

All joins preserve the other columns of both sides, so their names must not collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import containment, geometry
from dwellmap.functions.geometry import BoundingBox
from dwellmap.functions.sql_text import let, make_struct
from dwellmap.primitives import grid
from dwellmap.primitives.scratch import materialize

_WINDOW = BoundingBox.of("_window")
_OUTER = BoundingBox.of("_outer_box")
_ARC_KEYS = ["_key", "_inner_shape"]
_ARC_EDGES, _LONG_EDGE_METRES = 32, 1024
_EDGES_PER_CHAIN = 16
_STEP_METRES, _STEPS_ACROSS = 256, 32
_REGION_SIZE_METRES = 2048


def join_points_within(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point (``x``, ``y``) to the distinct polygons (``rings``) that strictly contain it.

    Points in the same grid cell share a window, so they are shuffled once and never replicated.
    """
    keyed_points, patches = _build_point_patches(points, polygons)
    pairs = keyed_points.join(patches.hint("merge"), "_key").filter(
        _contains_point_sql("_outer_box", "_patch")
    )
    return pairs.drop("_key", "_outer_box", "_patch")


def with_containing_polygons(
    points: DataFrame, polygons: DataFrame, name: str
) -> DataFrame:
    """Like ``join_points_within``, but return one row per point with non-null coordinates.

    The column ``name`` lists the containing polygons in ascending order. This avoids a second
    shuffle of the points when the caller would otherwise group the pairs by point.
    """
    keyed_points, patches = _build_point_patches(points, polygons)
    polygon_columns = ", ".join(
        column for column in polygons.columns if column != "rings"
    )
    candidate = f"struct(struct({polygon_columns}) AS owner, _outer_box, _patch)"
    candidates = patches.groupBy("_key").agg(
        F.expr(f"sort_array(collect_list({candidate})) AS _near")
    )
    containing_polygons = f"filter(_near, near -> {_contains_point_sql('near._outer_box', 'near._patch')}).owner"
    joined = keyed_points.join(materialize(candidates), "_key", "left")
    return joined.selectExpr(
        *points.columns, f"coalesce({containing_polygons}, array()) AS {name}"
    )


def join_polygons_within(
    inner: DataFrame,
    outer: DataFrame,
    condition: str = "true",
    by: Sequence[str] = (),
    min_level: int = 0,
) -> DataFrame:
    """Return the distinct pairs of an ``inner`` polygon and an ``outer`` one that fully covers it.

    Both sides have a ``rings`` column, which is dropped from the result. Shared edges and equal
    shapes count as covered. Pairs must also satisfy the SQL ``condition``, which is evaluated before
    the geometry. Partitioning ``by`` some output columns saves a shuffle in a downstream group-by.

    The inner side is replicated once per grid level in use. When the outer polygons are mostly
    large, set ``min_level`` to prevent a few small ones from adding lower levels.

    Each inner boundary is split into short arcs, which are compared only with the outer edges in
    their own windows, and long edges are covered by many small windows. The work is therefore
    roughly linear in the edge count, and a large pair is spread over many tasks. The full boundary
    is tested against just one edge of each hole to check whether it encloses that hole.
    """
    arcs = _arcs(inner)
    inner_box = BoundingBox.of("_inner_box")
    # A shape covers itself, so one edge per window is enough. There is always one on the west side.
    is_edge_needed = f"(_inner_shape != _shape OR {BoundingBox.around('edge').min_x} <= {_WINDOW.min_x})"
    patches = _patches(
        arcs.select(*_ARC_KEYS, "_window", "_inner_box", "_is_arc"),
        outer,
        _OUTER.holds(inner_box),
        key=_ARC_KEYS,
        relevant_edge=f"(_is_arc OR edge.opens_hole) AND {is_edge_needed}",
        lowest_level=grid.box_level_sql(inner_box),
        is_covered="_inner_shape = _shape",
        oriented=True,
        by_key=True,
        min_level=min_level,
    )
    path = f"coalesce(_arc, {geometry.orient_rings('rings')}[0])"
    covers_arc = let(
        "course", path, containment.covers_arc("_patch", "course", _WINDOW)
    )
    surrounds_hole = containment.surrounds_hole("_patch", "rings")
    # Keep the rows that determine the result: covered arcs, and full boundaries that enclose a hole.
    affects_coverage = f"""CASE WHEN ({condition}) IS NOT TRUE THEN false
        WHEN size(_patch.edges) = 0 THEN _patch.odd AND _is_arc
        WHEN _is_arc AND NOT {covers_arc} THEN false
        WHEN rings IS NULL THEN true
        ELSE _is_arc != ({surrounds_hole}) END"""
    output_columns = [name for name in inner.columns + outer.columns if name != "rings"]
    coverage_rows = (
        arcs.join(patches.hint("merge"), _ARC_KEYS)
        .filter(affects_coverage)
        .select(
            *output_columns,
            "_arcs",
            "_is_arc",
            F.expr("xxhash64(_inner_shape, _shape) AS _shapes"),
        )
    )
    return (
        (coverage_rows.repartition(*by) if by else coverage_rows)
        .groupBy(*output_columns, "_shapes", "_arcs")
        .agg(F.expr("count(*) = _arcs AND bool_and(_is_arc) AS _is_covered"))
        .filter("_is_covered")
        .select(*output_columns)
    )


def join_intersecting_boxes(
    left: DataFrame, left_box: str, right: DataFrame, right_box: str
) -> DataFrame:
    """Join rows whose bounding boxes, given as struct columns, overlap or touch.

    Rows are replicated across grid cells, so they should carry ids rather than geometries.
    """
    left_lower_pairs = join_intersecting_taller_boxes(left, left_box, right, right_box)
    right_lower_pairs = join_intersecting_taller_boxes(
        right, right_box, left, left_box, ties=False
    )
    return left_lower_pairs.unionByName(right_lower_pairs)


def join_intersecting_taller_boxes(
    low: DataFrame, low_box: str, high: DataFrame, high_box: str, ties: bool = True
) -> DataFrame:
    """Join intersecting boxes where ``high`` is on a higher grid level, or the same one if ``ties``.

    This returns every pair if ``low`` holds points, and every pair at least once in a self-join.
    """
    a = BoundingBox.of(low_box)
    b = BoundingBox.of(high_box)
    probes = grid.explode_to_cells(
        low, a, grid.explode_levels_sql(grid.box_level_sql(a))
    )
    if not ties:
        probes = probes.filter(f"_level > {grid.box_level_sql(a)}")
    # Boxes can share several cells. Deduplicate on the cell with their overlap's south-west corner.
    corner_cell = grid.cell_id_at_sql(
        f"greatest({a.min_x}, {b.min_x})", f"greatest({a.min_y}, {b.min_y})"
    )
    pairs = grid.join_cells(
        probes, grid.explode_to_cells(high, b, grid.box_level_sql(b))
    )
    return pairs.filter(f"IF({a.meets(b)}, _cell = {corner_cell}, false)").drop(
        "_cell", "_level"
    )


def filter_points_near(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Keep the points that share a level-0 grid cell with any polygon's bounding box.

    If the polygon side is small enough for Spark to broadcast, the points aren't shuffled.
    """
    return _semi_join_on_cell(
        _assign_point_cells(points), _assign_polygon_cells(polygons)
    ).select(points.columns)


def filter_polygons_near(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """The converse of ``filter_points_near``. A polygon is returned once per matching cell."""
    matched = _semi_join_on_cell(
        _assign_polygon_cells(polygons), _assign_point_cells(points)
    )
    return matched.select(polygons.columns)


def filter_by_regions(
    df: DataFrame, x: str, y: str, boxes: DataFrame, box: str
) -> DataFrame:
    """Keep the rows whose position (SQL ``x``, ``y``) is in a 2 km square that intersects a box.

    If there are few enough such regions for Spark to broadcast, the rows aren't shuffled.
    """
    in_region = F.expr(
        f"{_region_index_sql(x)} = _column AND {_region_index_sql(y)} = _row"
    )
    return df.join(
        materialize(_get_covered_regions(boxes, box)), in_region, "left_semi"
    )


def explode_corners_in_regions(df: DataFrame, frames: DataFrame, box: str) -> DataFrame:
    """Explode each row into two opposite corners of its ``box``, numbered 1 and 2 in ``corner``.

    ``corner`` is null unless the corner lies in a 2 km square that intersects a box in ``frames``.
    """
    west, south, east, north = map(_region_index_sql, BoundingBox.of(box))
    corners_sql = (
        f"stack(2, 1, {west}, {south}, 2, {east}, {north}) AS (corner, _column, _row)"
    )
    regions = (
        _get_covered_regions(frames, box)
        .withColumn("_is_touched", F.lit(True))
        .hint("merge")
    )
    corners = df.selectExpr("*", corners_sql).join(regions, ["_column", "_row"], "left")
    return corners.selectExpr(*df.columns, "IF(_is_touched, corner, NULL) AS corner")


def with_bounds(polygons: DataFrame, name: str) -> DataFrame:
    """Drop polygons with null ``rings`` and add the bounding box as the struct column ``name``."""
    return polygons.filter("rings IS NOT NULL").selectExpr(
        "*", f"{geometry.bounds('rings')} AS {name}"
    )


def shape_key(*extra_columns: str) -> Column:
    """Return a 96-bit hash of ``rings`` and any extra columns, for use as a deduplication key."""
    columns = ", ".join(["rings", *extra_columns])
    return F.expr(make_struct(a=f"xxhash64({columns})", b=f"hash({columns})"))


def explode_edges(polygons: DataFrame, oriented: bool = False) -> DataFrame:
    """Explode ``rings`` into one row per ``edge``. If ``oriented``, the interior is on its left."""
    return _explode_path_edges(_explode_rings(polygons, oriented))


def _explode_rings(polygons: DataFrame, oriented: bool) -> DataFrame:
    """Return one row per ring, as ``_xs`` and ``_ys``. ``_hole_start`` is a hole's first vertex."""
    other_columns = [name for name in polygons.columns if name != "rings"]
    rings = geometry.orient_rings("rings") if oriented else "rings"
    return polygons.selectExpr(
        *other_columns, f"posexplode({rings}) AS (_n, _ring)"
    ).selectExpr(
        *other_columns,
        "_ring.x AS _xs",
        "_ring.y AS _ys",
        "IF(_n > 0, _ring[0], NULL) AS _hole_start",
    )


def _split_into_chains(bounded_polygons: DataFrame, oriented: bool) -> DataFrame:
    """Split each ring into chains, whose ``_span`` box extends down to the polygon's minimum y."""
    chain_slices = {
        name: F.expr(f"slice({name}, _k, {_EDGES_PER_CHAIN + 1})")
        for name in ("_xs", "_ys")
    }
    span = BoundingBox(
        "array_min(_xs)", _OUTER.min_y, "array_max(_xs)", "array_max(_ys)"
    )
    return (
        _explode_rings(bounded_polygons, oriented)
        .selectExpr(
            "*", f"explode(sequence(1, size(_xs) - 1, {_EDGES_PER_CHAIN})) AS _k"
        )
        .withColumns(chain_slices)
        .selectExpr("* EXCEPT (_k)", f"{span.as_struct()} AS _span")
    )


def _explode_path_edges(paths: DataFrame) -> DataFrame:
    """Explode ring or chain rows into one row per ``edge``, dropping zero-length edges."""
    start, end = (make_struct(x=f"_xs[{k}]", y=f"_ys[{k}]") for k in ("_k - 1", "_k"))
    opens_hole = f"({start}.x <=> _hole_start.x AND {start}.y <=> _hole_start.y)"
    return (
        paths.selectExpr("*", "explode(sequence(1, size(_xs) - 1)) AS _k")
        .filter(f"{start}.x != {end}.x OR {start}.y != {end}.y")
        .selectExpr("*", f"{geometry.make_edge(start, end, opens_hole)} AS edge")
        .drop("_xs", "_ys", "_hole_start", "_k")
    )


def _region_index_sql(value: str) -> str:
    return f"floor({value} / {_REGION_SIZE_METRES}D)"


def _get_covered_regions(boxes: DataFrame, box: str) -> DataFrame:
    west, south, east, north = map(_region_index_sql, BoundingBox.of(box))
    return boxes.selectExpr(
        f"explode(sequence({west}, {east})) AS _column",
        f"explode(sequence({south}, {north})) AS _row",
    ).distinct()


def _assign_point_cells(points: DataFrame) -> DataFrame:
    return grid.explode_to_cells(points, BoundingBox.at("x", "y"), level="0")


def _assign_polygon_cells(polygons: DataFrame) -> DataFrame:
    return grid.explode_to_cells(with_bounds(polygons, "_window"), _WINDOW, level="0")


def _semi_join_on_cell(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right.select("_cell"), "_cell", "left_semi")


def _deduplicate_polygons(polygons: DataFrame, hash_column: str) -> DataFrame:
    """Drop duplicate rows, comparing ``rings`` by a hash that is kept as ``hash_column``."""
    key = [hash_column, *(name for name in polygons.columns if name != "rings")]
    non_null_polygons = polygons.filter("rings IS NOT NULL")
    return non_null_polygons.selectExpr(
        "*", f"xxhash64(rings) AS {hash_column}"
    ).dropDuplicates(key)


def _arcs(polygons: DataFrame) -> DataFrame:
    """Split the oriented boundaries into one row per ``_arc``, deduplicated on two hash keys.

    An arc's ``_window`` is its bounding box. An arc with a long edge is replaced by its individual
    edges, each repeated once per step along it; larger polygons use longer steps. One row per
    polygon keeps ``rings`` to check for enclosed holes: either its only arc, or an extra row with
    ``_is_arc`` false, whose window is the polygon's bounding box.

    Most polygons are a single short ring. Their ``_arc`` is null, as it is derivable from ``rings``.
    """
    step_metres = f"greatest({BoundingBox.of('_inner_box').longer_side()} / {_STEPS_ACROSS}, {_STEP_METRES})"
    step_part = make_struct(path="slice(path, k, 2)", box="box")
    step_parts = f"""flatten(transform(sequence(1, size(path) - 1), k -> transform(
        {geometry.segment_bounding_boxes("path[k - 1]", "path[k]", step_metres)}, box -> {step_part})))"""
    has_long_edge = f"""{BoundingBox.of("_inner_box").longer_side()} > {_LONG_EDGE_METRES} AND exists(
        {geometry.path_to_edges("path")}, e -> {BoundingBox.around("e").longer_side()} > {_LONG_EDGE_METRES})"""
    arc_part = make_struct(path="path", box=geometry.bounds("array(path)"))
    paths = geometry.split_into_arcs(geometry.orient_rings("rings"), _ARC_EDGES)
    parts = f"transform({paths}, path -> IF({has_long_edge}, {step_parts}, array({arc_part})))"

    is_single_short_ring = f"""size(rings) = 1 AND size(get(rings, 0)) BETWEEN 4 AND {_ARC_EDGES + 1}
        AND {BoundingBox.of("_inner_box").longer_side()} <= {_LONG_EDGE_METRES}"""
    full_boundary = f"array({make_struct(path='NULL', box='_inner_box')})"
    all_parts = f"IF(_arcs > 1, concat(_parts, {full_boundary}), _parts)"
    other_columns = [name for name in polygons.columns if name != "rings"]
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = ", ".join(
        ["_inner_shape", "_n", *(f"{name}, {name} IS NULL" for name in other_columns)]
    )
    is_full_boundary = "_part.path IS NULL"
    arc_rows = (
        with_bounds(polygons, "_inner_box")
        .selectExpr(
            "*",
            f"IF({is_single_short_ring}, {full_boundary}, flatten({parts})) AS _parts",
        )
        .selectExpr("*", "size(_parts) AS _arcs", "xxhash64(rings) AS _inner_shape")
        .selectExpr(
            "* EXCEPT (_parts)", f"posexplode_outer({all_parts}) AS (_n, _part)"
        )
        .selectExpr(
            *(
                *other_columns,
                "_inner_shape",
                "_arcs",
                f"xxhash64({hash_inputs}) AS _key",
            ),
            *("_n < _arcs AS _is_arc", "_part.path AS _arc"),
            f"IF({is_full_boundary}, NULL, _inner_box) AS _inner_box",
            f"IF({is_full_boundary}, NULL, _part.box) AS _window",
            "IF(_arcs = 1 OR _n = _arcs, rings, NULL) AS rings",
        )
    )
    # Pack the columns into one struct so all consumers read the same rows and can reuse this shuffle.
    # Boxes that can be derived from the rings are filled in after the shuffle.
    deduplicated = arc_rows.groupBy(*_ARC_KEYS).agg(
        F.first(F.struct(*arc_rows.drop(*_ARC_KEYS).columns)).alias("_rest")
    )
    bounds = F.expr(geometry.bounds("rings"))
    boxes = {name: F.coalesce(name, bounds) for name in ("_inner_box", "_window")}
    return deduplicated.select(*_ARC_KEYS, "_rest.*").withColumns(boxes)


def _build_point_patches(
    points: DataFrame, polygons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their grid cell id as ``_key``, and the patches for each cell."""
    column, row = (f"floor({axis} / {grid.CELL_WIDTHS[0]}D)" for axis in "xy")
    cell_id = grid.cell_id_sql(column, row, level="0")
    keyed_points = points.filter("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        "*", f"{cell_id} AS _key"
    )
    extent = BoundingBox.at("x", "y").over_rows().as_struct()
    windows = keyed_points.groupBy("_key").agg(F.expr(f"{extent} AS _window"))
    patches = _patches(
        windows, polygons, _OUTER.meets(_WINDOW), key=["_key", "_outer_box"]
    )
    return keyed_points, patches.drop("_shape")


def _contains_point_sql(box: str, patch: str) -> str:
    in_box = BoundingBox.of(box).holds(BoundingBox.at("x", "y"))
    return f"""CASE WHEN size({patch}.edges) = 0 THEN {patch}.odd
        WHEN {in_box} THEN {containment.contains_point(patch, "x", "y")} ELSE false END"""


def _patches(
    windows: DataFrame,
    polygons: DataFrame,
    relevant: str,
    key: Sequence[str],
    relevant_edge: str = "true",
    lowest_level: str = "0",
    is_covered: str = "false",
    oriented: bool = False,
    by_key: bool = False,
    min_level: int = 0,
) -> DataFrame:
    """Build each polygon's ``_patch`` for every ``relevant`` window that isn't entirely outside it.

    A ``relevant_edge`` affects the windows it intersects and those south of it. Its chain is
    therefore replicated across its grid columns from the polygon's bottom row up, and a window
    probes only the grid row it starts in. Chains are exploded only after joining to a window, so no
    edge is shuffled or sorted with a copy of its polygon's columns unless it contributes to a patch.

    Only the polygon's columns and the ``key`` columns are kept. If ``is_covered`` holds, a window
    that intersects an edge counts as inside and collects no edges. With ``by_key``, the patches
    are partitioned by the key alone, so a join on it doesn't shuffle them again.
    """
    polygon_columns = [name for name in polygons.columns if name != "rings"] + [
        "_shape"
    ]
    span = BoundingBox.of("_span")
    widths = grid.CHAIN_CELL_WIDTHS
    bounded_polygons = with_bounds(
        _deduplicate_polygons(polygons, "_shape"), "_outer_box"
    )
    level = f"greatest({grid.box_level_sql(_OUTER)}, {min_level})"
    chains = grid.explode_to_cells(
        _split_into_chains(bounded_polygons, oriented), span, level, widths
    )
    levels = bounded_polygons.selectExpr(f"{level} AS _level")
    probes = grid.explode_to_cells(
        windows,
        _WINDOW._replace(max_y=_WINDOW.min_y),
        grid.explode_levels_sql(lowest_level),
        widths,
    ).join(F.broadcast(levels.distinct()), "_level", "left_semi")
    # A chain and a window can share several grid columns. Keep only the last to avoid duplicates.
    last_cell = grid.cell_id_at_sql(
        f"least({span.max_x}, {_WINDOW.max_x})", _WINDOW.min_y, widths
    )
    matched_chains = grid.join_cells(probes, chains).filter(
        f"IF({span.meets(_WINDOW)} AND {relevant}, _cell = {last_cell}, false)"
    )
    # Exploding this drops edges that don't affect the patch, and tests each of the rest only once.
    edge_classification = f"""CASE WHEN NOT ({relevant_edge}) THEN NULL
        WHEN {geometry.intersects_box("edge", _WINDOW)} THEN array(true)
        WHEN {geometry.crosses_north_ray("edge", _WINDOW.max_x, _WINDOW.max_y)} THEN array(false) END"""
    patch = make_struct(edges="_edges", east="_east", odd="_odd")
    should_collect_edge = f"_touches AND NOT ({is_covered})"
    classified_edges = (
        _explode_path_edges(matched_chains)
        .selectExpr("*", f"explode({edge_classification}) AS _touches")
        .selectExpr(
            *(*key, *polygon_columns, "_touches"),
            f"IF({should_collect_edge}, edge, NULL) AS edge",
            f"IF({should_collect_edge}, {_WINDOW.max_x}, NULL) AS _east",
        )
    )
    return (
        (classified_edges.repartition(*key) if by_key else classified_edges)
        .groupBy(*key, *polygon_columns)
        .agg(
            F.expr("collect_list(edge) AS _edges"),
            F.expr("max(_east) AS _east"),
            F.expr(
                "count_if(NOT _touches) % 2 = 1 OR any(_touches AND edge IS NULL) AS _odd"
            ),
        )
        .filter("_odd OR size(_edges) > 0")
        .selectExpr("* EXCEPT (_edges, _east, _odd)", f"{patch} AS _patch")
    )
