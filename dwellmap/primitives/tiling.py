"""Subdivide overlapping outlines into self-contained tiles with few edges each.

Outlines are given as directed edges ``x1``, ``y1``, ``x2``, ``y2`` with integer weights, and only
their winding number at each point matters. A tile holds the edges clipped to it, plus extra edges
along its boundary that close the outlines again. This preserves the winding number at every point
in the tile, so each tile can be measured independently.

No fixed grid suits both dense, small polygons and long, narrow ones. Instead, a tile with too many
edges is rotated until they are as horizontal as possible and split into horizontal slices, which
are processed recursively. This preserves areas, but not positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize

_MAX_EDGES_PER_TILE = 96


def subdivide_into_tiles(
    edges: DataFrame, group_col: str, weights: Sequence[str]
) -> DataFrame:
    """Split the edges of each ``group_col`` value into tiles, identified by ``tile``.

    Tiles whose first weight is zero on every edge are dropped. A tile stays over the edge limit
    only if another split didn't reduce its edge count, for example where many edges share a point.
    """
    tile_keys = [group_col, "tile"]
    edges = materialize(
        edges.selectExpr("*", "0L AS tile", "bigint(NULL) AS edges_before")
    )
    edges_by_level, leaf_tiles = [], []
    while True:
        plans = materialize(_plan_tile_splits(edges, tile_keys, weights[0]))
        tiles_to_split = plans.filter("is_crowded")
        edges_by_level.append(edges.drop("edges_before"))
        leaf_tiles.append(plans.filter("NOT is_crowded").select(tile_keys))
        if tiles_to_split.isEmpty():
            # A single join over all levels leaves the edges partitioned by tile for the caller.
            # Spark would push a semi-join through the union, giving one join per level.
            return union_all_by_name(edges_by_level).join(
                union_all_by_name(leaf_tiles).hint("merge"), tile_keys
            )
        segments = _slice_edges(
            edges.drop("edges_before").join(tiles_to_split, tile_keys),
            group_col,
            weights,
        )
        edges = materialize(
            _close_outlines(segments, [*tile_keys, "edges_before"], weights)
        )


def _plan_tile_splits(
    edges: DataFrame, tile_keys: list[str], required_weight: str
) -> DataFrame:
    """Decide whether to split each tile, and the ``angle``, number and position of its ``slices``.

    Split lines cross the fewest edges when the edges' extent across them is smallest relative to
    the vertex spread. Both are quadratic forms, so the best direction is a generalised eigenvector.
    """
    dx, dy = "(x2 - x1)", "(y2 - y1)"
    moments = {
        "edges": "count(*)",
        "is_crowded": f"count(*) > {_MAX_EDGES_PER_TILE} AND (count(*) < max(edges_before)) IS NOT FALSE",
        "is_needed": f"bool_or({required_weight} != 0)",
        **{"mean_x": "avg(x1)", "mean_y": "avg(y1)"},
        **{"pxx": "var_pop(x1)", "pxy": "covar_pop(x1, y1)", "pyy": "var_pop(y1)"},
        **{
            "dxx": f"avg({dx} * {dx})",
            "dxy": f"avg({dx} * {dy})",
            "dyy": f"avg({dy} * {dy})",
        },
    }
    sqrt_discriminant = (
        "sqrt(greatest(trace * trace - 4 * product * (pxx * pyy - pxy * pxy), 0))"
    )
    return (
        edges.groupBy(*tile_keys)
        .agg(*(F.expr(sql).alias(name) for name, sql in moments.items()))
        .filter("is_needed")
        .selectExpr(
            "*",
            "dxx * pyy + dyy * pxx - 2 * dxy * pxy AS trace",
            "dxx * dyy - dxy * dxy AS product",
            f"greatest(try_divide(2 * product, trace + {sqrt_discriminant}), 1e-12) AS ratio",
            "atan2(2 * (dxy - ratio * pxy), dxx - dyy - ratio * (pxx - pyy)) / 2 AS angle",
            "pxx * pow(sin(angle), 2) - pxy * sin(2 * angle) + pyy * pow(cos(angle), 2) AS spread",
            f"greatest(ceil(least(3 * edges / {_MAX_EDGES_PER_TILE}, 2 / sqrt(ratio))), 3) AS slices",
            "sqrt(12 * greatest(spread, 1e-12)) / slices AS height",
            "mean_y * cos(angle) - mean_x * sin(angle) - height * slices / 2 AS bottom",
        )
        .select(
            *tile_keys, "is_crowded", "edges", "angle", "slices", "height", "bottom"
        )
    )


def _slice_edges(edges: DataFrame, group_col: str, weights: Sequence[str]) -> DataFrame:
    """Rotate the edges and clip them to each slice. The first and last slices are open-ended."""
    rotated = {}
    for n in (1, 2):
        rotated[f"x{n}"] = F.expr(f"x{n} * cos(angle) + y{n} * sin(angle)")
        rotated[f"y{n}"] = F.expr(f"y{n} * cos(angle) - x{n} * sin(angle)")

    def slice_index_sql(n: int) -> str:
        return f"least(greatest(floor((y{n} - bottom) / height), 0), slices - 1) AS slice{n}"

    def endpoint_sql(n: int) -> str:
        y = f"bottom + height * IF(slice{n} < slice, slice, slice + 1)"
        x = f"x1 + (x2 - x1) * least(greatest(try_divide({y} - y1, y2 - y1), 0), 1)"
        original = f"struct(x{n} AS x, y{n} AS y)"
        clipped = f"struct({x} AS x, {y} AS y)"
        return f"IF(slice = slice{n}, {original}, {clipped}) AS end{n}"

    return (
        edges.withColumns(rotated)
        .selectExpr("*", slice_index_sql(1), slice_index_sql(2))
        .selectExpr("*", "explode(sequence(slice1, slice2)) AS slice")
        .selectExpr(
            *(
                group_col,
                "xxhash64(tile, slice) AS tile",
                "edges AS edges_before",
                *weights,
            ),
            *(
                endpoint_sql(1),
                endpoint_sql(2),
                "slice != slice1 AS enters",
                "slice != slice2 AS leaves",
            ),
        )
    )


def _close_outlines(
    segments: DataFrame, tile_keys: list[str], weights: Sequence[str]
) -> DataFrame:
    """Close the clipped outlines by adding edges along each split line from exits to entries."""
    exits = segments.filter("leaves").selectExpr(
        *tile_keys, "end2.x AS x1", "end2.y AS y1", *weights
    )
    entries = segments.filter("enters").selectExpr(
        *tile_keys, "end1.*", *(f"-{name}" for name in weights)
    )
    boundary_window = Window.partitionBy(*tile_keys, "y1").orderBy("x1")
    cumulative_window = boundary_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    boundary_edges = exits.union(entries).select(
        *(
            *tile_keys,
            "x1",
            "y1",
            F.lead("x1").over(boundary_window).alias("x2"),
            F.col("y1").alias("y2"),
        ),
        *(F.sum(name).over(cumulative_window).alias(name) for name in weights),
    )
    has_nonzero_weight = " OR ".join(f"{name} != 0" for name in weights)
    return boundary_edges.filter(f"x1 < x2 AND ({has_nonzero_weight})").union(
        segments.select(*tile_keys, "end1.*", "end2.*", *weights)
    )
