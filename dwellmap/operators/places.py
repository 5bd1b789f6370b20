"""Find each user's frequent places by density-based clustering of their positions.

This is exact grid-based DBSCAN, following Gan and Tao, "DBSCAN Revisited" (2015). Cells are small
enough that all points in a cell are within the radius of each other. Dense cells, such as those
with a user's thousands of reports from home, are therefore classified by count alone, and
per-point distances are only computed at the sparse edges of a cluster.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.functions.projection import project_reports
from dwellmap.functions.sql_text import make_struct
from dwellmap.operators.stays import filter_traceable_reports
from dwellmap.primitives import graph
from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize

# Cell side length as a fraction of the radius: slightly below 1 / sqrt(2).
_CELL_SIZE_TO_RADIUS = 0.7
# The hash is redundant in the key, but speeds up sorting as the leading column.
_CELL_KEYS = ["cell_hash", "user_id", "cell_x", "cell_y"]
_CELL_HASH_EXPR = "xxhash64(user_id, cell_x, cell_y) AS cell_hash"
# Points within the radius are at most two cells apart. Such cells are joined on square cell blocks.
_REACH_CELLS, _BLOCK_CELLS = 2, 8
_COUNT_COLUMNS = ["reports", "night_reports"]
_LINK_COLUMNS = ["user_id", "source", "target"]
# A part is a cell or a subdivision of one. Each split appends two digits to the parent part's id.
_ROOT_PART_EXPR = "concat_ws('/', user_id, cell_x, cell_y)"
_SPLITS_PER_AXIS = 4
# An axis-aligned box fits a diagonal street poorly, so parts also get boxes rotated by these angles.
_ROTATION_ANGLES = [math.radians(degrees) for degrees in (22.5, 45, 67.5)]
_ROTATION_TOLERANCE_METRES = 1e-6


def find_frequent_places(
    reports: DataFrame, radius: float = 25.0, min_reports: int = 4
) -> DataFrame:
    """Return one row per cluster of core reports, with its centroid.

    A core report has at least ``min_reports`` reports from the same user within ``radius`` metres,
    including itself. ``place_id`` is the cluster's lowest report id. ``is_house`` marks the user's
    cluster with the most night reports, if there are any.
    """
    points = _reports_to_points(reports, radius)
    sparse_points = _assign_cells(
        materialize(_classify_sparse_cell_points(points, radius, min_reports)), radius
    )
    dense_cells = _aggregate_cells(points).filter(F.col("reports") >= min_reports)
    cells = materialize(
        dense_cells.union(_aggregate_cells(sparse_points.filter("is_core")))
    )
    links = _find_cell_links(cells, points, sparse_points.filter("NOT is_core"), radius)
    components = graph.connected_components(links, ["user_id"])
    places = (
        cells.join(components, ["user_id", "node"], "left")
        .groupBy(F.expr("coalesce(component, node) AS place_id"), "user_id")
        .agg(
            F.expr("sum(reports) AS reports"),
            *(F.expr(f"sum(sum_{axis}) / sum(reports) AS {axis}") for axis in "xy"),
            F.expr("sum(night_reports) AS night_reports"),
        )
    )
    house_id_expr = "min_by(place_id, struct(-night_reports, place_id)) FILTER (WHERE night_reports > 0)"
    houses = places.groupBy("user_id").agg(F.expr(f"{house_id_expr} AS house_id"))
    places_with_house = join_totals(places, houses, "user_id")
    return places_with_house.selectExpr(
        *places.columns, "place_id <=> house_id AS is_house"
    )


def _reports_to_points(reports: DataFrame, radius: float) -> DataFrame:
    """Convert each report to a projected point with its grid cell.

    A cell's points are stored contiguously, so they are partially aggregated before later shuffles.
    """
    points = project_reports(filter_traceable_reports(reports)).select(
        "user_id",
        "x",
        "y",
        F.col("id").alias("first_id"),
        times.is_night("ts").alias("is_night"),
    )
    sorted_points = _assign_cells(
        points.hint("rebalance", "user_id"), radius
    ).sortWithinPartitions(*_CELL_KEYS)
    materialized = materialize(sorted_points.select(points.columns))
    with_counts = materialized.selectExpr(
        "*", "1L AS reports", "bigint(is_night) AS night_reports"
    )
    return _assign_cells(with_counts, radius)


def _assign_cells(points: DataFrame, radius: float) -> DataFrame:
    cell_size = radius * _CELL_SIZE_TO_RADIUS
    with_cells = points.selectExpr(
        "*", *(f"floor({axis} / {cell_size}D) AS cell_{axis}" for axis in "xy")
    )
    return with_cells.selectExpr("*", _CELL_HASH_EXPR)


def _aggregate_cells(points: DataFrame) -> DataFrame:
    return points.groupBy(*_CELL_KEYS).agg(
        F.expr("min(first_id) AS node"),
        *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
        *(F.expr(f"sum({axis} * reports) AS sum_{axis}") for axis in "xy"),
        _extreme_points(),
    )


def _classify_sparse_cell_points(
    points: DataFrame, radius: float, min_reports: int
) -> DataFrame:
    """Return the distinct points in sparse cells, with ``is_core`` set if they have enough neighbours."""
    # A cell's first few points show whether it is sparse; Spark applies this limit before the shuffle.
    cell_window = Window.partitionBy(*_CELL_KEYS)
    sparse_points = (
        points.withColumn("place", F.row_number().over(cell_window.orderBy("first_id")))
        .filter(F.col("place") <= min_reports)
        .withColumn("in_cell", F.sum("reports").over(cell_window))
        .filter(F.col("in_cell") < min_reports)
        .groupBy(*_CELL_KEYS, "x", "y")
        .agg(
            F.expr("min(first_id) AS first_id"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .select("user_id", "x", "y", "first_id", *_COUNT_COLUMNS)
    )

    def block_index_sql(axis: str, offset: float = 0) -> str:
        return f"floor(({axis} + {float(offset)}D) / {2.0 * radius}D)"

    nearby_block_exprs = (
        f"explode(sequence({block_index_sql(axis, -radius)}, {block_index_sql(axis, radius)})) AS block_{axis}"
        for axis in "xy"
    )
    probes = sparse_points.selectExpr("*", *nearby_block_exprs).selectExpr(
        "xxhash64(user_id, block_x, block_y) AS block", *sparse_points.columns
    )
    candidates = points.selectExpr(
        f"xxhash64(user_id, {block_index_sql('x')}, {block_index_sql('y')}) AS block",
        "user_id",
        "x AS other_x",
        "y AS other_y",
    )
    return (
        candidates.join(probes.hint("merge"), ["block", "user_id"])
        .filter(_within_radius_sql("(x - other_x)", "(y - other_y)", radius))
        .groupBy(*sparse_points.columns)
        .agg(F.expr(f"count(*) >= {min_reports} AS is_core"))
    )


def _find_cell_links(
    cells: DataFrame, points: DataFrame, non_core_points: DataFrame, radius: float
) -> DataFrame:
    """Return the pairs of cells that have core points within ``radius`` of each other.

    Comparing the cells' extreme points resolves nearly all pairs. For the rest, both cells are
    subdivided repeatedly until two parts have extreme points within the radius, or no bounding
    boxes are within it.
    """
    pairs = _judged(_neighbouring_cells(cells), radius)
    links = pairs.filter("is_linked").select(*_LINK_COLUMNS)
    unresolved_pairs = pairs.filter("NOT is_linked")
    points, non_core_points = (
        df.selectExpr(f"{_ROOT_PART_EXPR} AS part", "x", "y")
        for df in (points, non_core_points)
    )
    unresolved_parts = unresolved_pairs.selectExpr("explode(array(one, other)) AS part")
    points = materialize(points.join(unresolved_parts, "part", "left_semi"))
    points = points.join(non_core_points, points.columns, "left_anti")
    while not unresolved_pairs.isEmpty():
        points = materialize(_split_parts(points, unresolved_pairs))
        pairs = _judged(_refine_part_pairs(points, unresolved_pairs), radius)
        new_links = pairs.filter("is_linked").select(*_LINK_COLUMNS).distinct()
        links = links.union(new_links)
        unresolved_pairs = pairs.filter(_rotated_boxes_near_sql(radius)).join(
            new_links, _LINK_COLUMNS, "left_anti"
        )
    return links


def _neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return pairs of nearby cells as parts ``one`` and ``other``, with their extreme points."""

    def block_index_sql(axis: str, offset: int = 0) -> str:
        return f"floor((cell_{axis} + {offset}) / {_BLOCK_CELLS})"

    sources = cells.selectExpr(
        "*",
        f"explode(sequence({block_index_sql('x')}, {block_index_sql('x', _REACH_CELLS)})) AS block_x",
        f"explode(sequence({block_index_sql('y', -_REACH_CELLS)}, {block_index_sql('y', _REACH_CELLS)})) AS block_y",
    ).selectExpr(
        *("user_id", "block_x", "block_y", "cell_x AS from_x", "cell_y AS from_y"),
        *("node AS source", f"{_ROOT_PART_EXPR} AS one", "extremes AS ours"),
    )
    targets = cells.selectExpr(
        *_CELL_KEYS,
        *(f"{block_index_sql(axis)} AS block_{axis}" for axis in "xy"),
        "node AS target",
        "extremes AS theirs",
    )
    pairs = (
        sources.join(targets.hint("merge"), ["user_id", "block_x", "block_y"])
        .filter(f"greatest(cell_x - from_x, abs(cell_y - from_y)) <= {_REACH_CELLS}")
        .filter("cell_x > from_x OR cell_x = from_x AND cell_y > from_y")
    )
    return pairs.selectExpr(
        *_LINK_COLUMNS, "one", "ours", f"{_ROOT_PART_EXPR} AS other", "theirs"
    )


def _judged(pairs: DataFrame, radius: float) -> DataFrame:
    """Filter to the part pairs whose bounding boxes are within ``radius`` and add ``is_linked``.

    A pair is linked if an extreme point of one part is within ``radius`` of one of the other's.
    """
    is_linked_expr = " OR ".join(
        _points_near_sql(f"ours[{i}]", f"theirs[{j}]", radius)
        for i, j in product(range(4), repeat=2)
    )
    candidate_pairs = pairs.filter(_boxes_near_sql("ours", "theirs", radius))
    return materialize(candidate_pairs.withColumn("is_linked", F.expr(is_linked_expr)))


def _split_parts(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each point of the paired parts to a smaller ``part``, keeping the old one as ``parent``.

    Each part is split over its own bounding box, so a split always separates some of its points.
    """

    def bucket_index_sql(axis: str) -> str:
        low, high = (f"array_{agg}(extremes.{axis})" for agg in ("min", "max"))
        fraction = f"coalesce(try_divide({axis} - {low}, {high} - {low}), 0D)"
        return f"least(floor({_SPLITS_PER_AXIS} * {fraction}), {_SPLITS_PER_AXIS - 1})"

    parts = pairs.selectExpr("stack(2, one, ours, other, theirs) AS (part, extremes)")
    return join_totals(points, parts.dropDuplicates(["part"]), "part").selectExpr(
        "part AS parent",
        f"concat_ws('/', part, {bucket_index_sql('x')}, {bucket_index_sql('y')}) AS part",
        "x",
        "y",
    )


def _refine_part_pairs(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand each pair of parts into all pairs of their child parts, at most 256."""
    parts = points.groupBy("parent", "part").agg(_extreme_points(), _rotated_boxes())
    refined_pairs = pairs.selectExpr(
        *_LINK_COLUMNS, "one AS one_parent", "other AS other_parent"
    )
    for side, extremes_column in (("one", "ours"), ("other", "theirs")):
        side_parts = parts.toDF(
            f"{side}_parent", side, extremes_column, f"{side}_boxes"
        )
        refined_pairs = refined_pairs.join(side_parts, f"{side}_parent")
    return refined_pairs.drop("one_parent", "other_parent")


def _extreme_points() -> Column:
    """Aggregate a group into its westernmost, easternmost, southernmost and northernmost points."""
    point_exprs = [
        make_struct(x=f"{agg}(x)", y=f"{agg}_by(y, x)") for agg in ("min", "max")
    ]
    point_exprs += [
        make_struct(x=f"{agg}_by(x, y)", y=f"{agg}(y)") for agg in ("min", "max")
    ]
    return F.expr(f"array({', '.join(point_exprs)}) AS extremes")


def _rotated_boxes() -> Column:
    """Aggregate a group into the min and max corners of its bounding box at each rotation angle."""

    def corners_sql(angle: float) -> str:
        cos = f"{math.cos(angle)}D"
        sin = f"{math.sin(angle)}D"
        x = f"x * {cos} + y * {sin}"
        y = f"y * {cos} - x * {sin}"
        return ", ".join(
            make_struct(x=f"{agg}({x})", y=f"{agg}({y})") for agg in ("min", "max")
        )

    return F.array(
        *(F.expr(f"array({corners_sql(angle)})") for angle in _ROTATION_ANGLES)
    )


def _rotated_boxes_near_sql(radius: float) -> str:
    return " AND ".join(
        _boxes_near_sql(
            f"one_boxes[{i}]", f"other_boxes[{i}]", radius + _ROTATION_TOLERANCE_METRES
        )
        for i in range(len(_ROTATION_ANGLES))
    )


def _points_near_sql(a: str, b: str, radius: float) -> str:
    return _within_radius_sql(f"({a}.x - {b}.x)", f"({a}.y - {b}.y)", radius)


def _boxes_near_sql(a: str, b: str, radius: float) -> str:
    """Build a predicate for whether the bounding boxes of two point arrays are within ``radius``."""
    gap_x, gap_y = (f"""greatest(array_min({a}.{axis}) - array_max({b}.{axis}),
            array_min({b}.{axis}) - array_max({a}.{axis}), 0D)""" for axis in "xy")
    return _within_radius_sql(gap_x, gap_y, radius)


def _within_radius_sql(dx: str, dy: str, radius: float) -> str:
    return f"pow({dx}, 2) + pow({dy}, 2) <= {float(radius) ** 2}D"
