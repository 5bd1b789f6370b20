"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dwellmap.primitives.timeline import MIN_SLICE_ROWS_SETTING
from dwellmap.session import build_session
from dwellmap.sources import tables
from dwellmap.sources.layout import FOLDER_BYTES_SETTING, ROW_GROUP_ROWS_SETTING
from dwellmap.sources.tables import Table

ALL_TABLES = [value for value in vars(tables).values() if isinstance(value, Table)]
START = datetime(2022, 3, 7, 8)


def build_local_session() -> SparkSession:
    """Build a local session in a time zone with DST; results must not depend on the time zone."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set library-specific config values, unsetting them on exit."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def force_small_slices(spark: SparkSession) -> AbstractContextManager[None]:
    """Force timelines to split even small keys into slices, as they do for skewed keys."""
    return settings(spark, {MIN_SLICE_ROWS_SETTING: 1})


def force_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Force small tables to be written with many directories and row groups, like large ones."""
    return settings(spark, {FOLDER_BYTES_SETTING: 20_000, ROW_GROUP_ROWS_SETTING: 100})


def get_dataset_path(name: str) -> str:
    """Return the path of a shared dataset under TEST_DATA_DIR."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root, name))


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows, using a table's schema or a DDL string."""
    table = Table("rows", table) if isinstance(table, str) else table
    records = (
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(table, records), table.schema)


def write_input_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet and return the folder path; omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by the repr of their non-float values, then by their floats."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats with a 1e-9 tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_match(a, b)
    ]
    assert (
        not mismatches
    ), f"first rows that differ, as (found, wanted): {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after START (08:00 on a Monday)."""
    return START + timedelta(minutes=minutes)


def ring(*vertices: tuple[float, float]) -> list[dict]:
    """Build a closed ring from the given vertices."""
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def rectangle(west: float, south: float, east: float, north: float) -> list[dict]:
    """Build the ring of an axis-aligned rectangle."""
    return ring((west, south), (east, south), (east, north), (west, north))


def circle(num_vertices: int, radius: float, x: float = 0, y: float = 0) -> list[dict]:
    """Build the ring of a regular polygon centred on (x, y)."""
    angles = (2 * math.pi * n / num_vertices for n in range(num_vertices))
    return ring(*((x + radius * math.cos(a), y + radius * math.sin(a)) for a in angles))


def block(osm_id: int, bounds: Sequence[float], **columns: object) -> dict:
    """Build a rectangular polygon row with its area computed from the bounds."""
    west, south, east, north = bounds
    area = float((east - west) * (north - south))
    return {
        "osm_id": osm_id,
        "part_no": 0,
        "rings": [rectangle(*bounds)],
        "way_area": area,
        **columns,
    }
