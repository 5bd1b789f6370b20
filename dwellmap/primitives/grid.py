"""Hierarchical grid index that turns a proximity join into an equi-join, for shapes of any size.

Cells are vertical strips on four levels, and each shape is assigned a level based on its height.
Even the tallest cells are narrow. A large shape is thus spread over many join keys instead of
creating a hot key, and each cell contains only a few of its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dwellmap.functions.geometry import BoundingBox

# Cell sizes in metres, per level. Powers of two keep cell boundaries exact and the levels aligned.
CELL_WIDTHS = (128, 128, 512, 2048)
CELL_HEIGHTS = (256, 4096, 65536, 1048576)
# Edge chains are fewer and longer than single edges, so they use wider cells.
CHAIN_CELL_WIDTHS = (512, 1024, 2048, 2048)

_MAX_LEVEL = len(CELL_HEIGHTS) - 1


def box_level_sql(box: BoundingBox) -> str:
    """Return SQL for the lowest level at which a bounding box is at most two cells high."""
    height = f"{box.max_y} - {box.min_y}"
    when_clauses = " ".join(
        f"WHEN {height} <= {2 * CELL_HEIGHTS[n]}D THEN {n}" for n in range(_MAX_LEVEL)
    )
    return f"CASE {when_clauses} ELSE {_MAX_LEVEL} END"


def explode_levels_sql(min_level: str) -> str:
    """Return SQL that generates one row per level, from ``min_level`` up."""
    return f"explode(sequence({min_level}, {_MAX_LEVEL}))"


def cell_id_sql(column: str, row: str, level: str = "_level") -> str:
    """Return SQL that packs a cell into a single integer id, so Spark can use radix sort."""
    return f"(shiftleft({column}, 32) + shiftleft({row}, 2) + {level})"


def cell_id_at_sql(x: str, y: str, widths: tuple[int, ...] = CELL_WIDTHS) -> str:
    """Return SQL for the id of the cell at ``_level`` that contains a point."""
    return cell_id_sql(_column_index_sql(x, widths), _row_index_sql(y))


def explode_to_cells(
    df: DataFrame, box: BoundingBox, level: str, widths: tuple[int, ...] = CELL_WIDTHS
) -> DataFrame:
    """Explode each row into one row per ``_cell`` at its ``_level`` that its box intersects."""
    column_indices = f"sequence({_column_index_sql(box.min_x, widths)}, {_column_index_sql(box.max_x, widths)})"
    row_indices = f"sequence({_row_index_sql(box.min_y)}, {_row_index_sql(box.max_y)})"
    return (
        df.selectExpr("*", f"{level} AS _level")
        .selectExpr(
            "*",
            f"explode({column_indices}) AS _column",
            f"explode({row_indices}) AS _row",
        )
        .selectExpr(
            "* EXCEPT (_column, _row)", f"{cell_id_sql('_column', '_row')} AS _cell"
        )
    )


def join_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two outputs of ``explode_to_cells`` on their cell id.

    The planner cannot estimate their sizes after the explode, so it must not broadcast either side.
    """
    pairs = left.drop("_level").join(right.drop("_level").hint("merge"), "_cell")
    return pairs.selectExpr("*", "int(_cell & 3) AS _level")


def _column_index_sql(x: str, widths: tuple[int, ...]) -> str:
    return f"floor({x} / {_cell_size_sql(widths)})"


def _row_index_sql(y: str) -> str:
    return f"floor({y} / {_cell_size_sql(CELL_HEIGHTS)})"


def _cell_size_sql(sizes: tuple[int, ...]) -> str:
    return f"array({', '.join(f'{size}D' for size in sizes)})[_level]"
