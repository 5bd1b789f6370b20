"""Exact k-nearest-neighbour join for points, with no limit on the search distance.

The targets are recursively split into cells, each by a grid over its own bounding box, until every
cell holds one target. All query points traverse that tree together, with one join per level. Each
query prunes the cells whose minimum distance exceeds an upper bound on its k-th nearest distance
(Roussopoulos et al., "Nearest Neighbor Queries", 1995), so it visits only a few cells per level
even if a dense cluster of targets is about equally far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions.geometry import BoundingBox
from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize

_GRID_SIZE = 4


def find_k_nearest(queries: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Return each query point's ``count`` nearest targets of the same kind, or all if fewer exist.

    Both inputs need a unique ``id``, a ``kind``, ``x`` and ``y``, all non-null. The result has
    ``id``, a 1-based ``rank_no``, ``target_id`` and ``distance``. Ties go to the lower target id.
    """
    colocated_rank = F.row_number().over(
        Window.partitionBy("kind", "x", "y").orderBy("id")
    )
    members = targets.withColumn("place", colocated_rank).filter(f"place <= {count}")
    members = materialize(
        members.selectExpr("id", "kind", "x", "y", "0L AS parent", "0L AS cell")
    )
    cells = _aggregate_cells(members)
    frontier = queries.selectExpr(
        "id", "kind", "x", "y", "0L AS cell", "double(NULL) AS reach"
    )
    while True:
        members = materialize(
            _split(members, cells.join(frontier, ["kind", "cell"], "left_semi"))
        )
        cells = _aggregate_cells(members)
        frontier = materialize(
            _promising(_expand_frontier(frontier, cells, count), count)
        )
        if frontier.filter("targets > 1").isEmpty():
            break
    rank_no = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "target_id")
    )
    ranked = frontier.select("id", rank_no.alias("rank_no"), "target_id", "distance")
    return ranked.filter(f"rank_no <= {count}")


def _aggregate_cells(members: DataFrame) -> DataFrame:
    bounds = F.expr(f"{BoundingBox.at('x', 'y').over_rows().as_struct()} AS box")
    target_stats = F.expr("count(*) AS targets"), F.expr("min(id) AS target_id")
    return materialize(
        members.groupBy("kind", "parent", "cell").agg(bounds, *target_stats)
    )


def _split(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign the members of ``cells`` to child cells, one per member if the cell has only a few.

    Child cells are square regardless of the parent's shape, because many thin cells would fall
    within a query's search radius.
    """
    area = "(box.max_x - box.min_x) * (box.max_y - box.min_y)"
    side = f"greatest(sqrt({area}) / {_GRID_SIZE}, {BoundingBox.of('box').longer_side()} / {_GRID_SIZE**2})"
    column, row = (
        f"floor(try_divide({axis} - box.min_{axis}, {side}))" for axis in "xy"
    )
    child = (
        f"IF(targets <= {_GRID_SIZE**2}, xxhash64(id), xxhash64(cell, {column}, {row}))"
    )
    joined = members.join(
        cells.select("kind", "cell", "box", "targets"), ["kind", "cell"]
    )
    return joined.selectExpr(
        "id", "kind", "x", "y", "cell AS parent", f"{child} AS cell"
    )


def _expand_frontier(frontier: DataFrame, cells: DataFrame, count: int) -> DataFrame:
    """Pair each query with the children of its cells, pruning those ruled out by closer siblings.

    Siblings are few and collected into one row, so most are pruned before they are shuffled.
    """

    def distance_sql(offset_template: str, box: str) -> str:
        dx, dy = (offset_template.format(v=axis, box=box) for axis in "xy")
        return f"sqrt({dx} * {dx} + {dy} * {dy})"

    min_offset = "greatest({box}.min_{v} - {v}, {v} - {box}.max_{v}, 0)"
    max_offset = "greatest({v} - {box}.min_{v}, {box}.max_{v} - {v})"
    children_by_parent = cells.groupBy("kind", "parent").agg(
        F.expr("collect_list(struct(cell, box, targets, target_id)) AS children")
    )
    max_distance = distance_sql(max_offset, "child.box")
    per_target = f"array_repeat({max_distance}, int(least(child.targets, {count})))"
    radius = f"get(sort_array(flatten(transform(children, child -> {per_target}))), {count - 1})"
    parents = frontier.selectExpr("id", "kind", "x", "y", "cell AS parent", "reach")
    return (
        join_totals(parents, children_by_parent, ["kind", "parent"])
        .selectExpr(
            "id", "kind", "x", "y", "children", f"least(reach, {radius}) AS reach"
        )
        .selectExpr("* EXCEPT (children)", "inline(children)")
        .withColumn("distance", F.expr(distance_sql(min_offset, "box")))
        .withColumn("farthest", F.expr(distance_sql(max_offset, "box")))
        .filter("(distance <= reach) IS NOT FALSE")
    )


def _promising(pairs: DataFrame, count: int) -> DataFrame:
    """Update each query's search radius (``reach``) and prune the query-cell pairs beyond it."""
    query_window = Window.partitionBy("id")
    has_enough_targets = (
        F.sum("targets").over(query_window.orderBy("farthest")) >= count
    )
    return (
        pairs.withColumn("reach", F.when(has_enough_targets, F.col("farthest")))
        .withColumn("reach", F.min("reach").over(query_window))
        .filter("(distance <= reach) IS NOT FALSE")
        .select(
            "id", "kind", "x", "y", "cell", "targets", "target_id", "distance", "reach"
        )
    )
