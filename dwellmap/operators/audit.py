"""Data quality checks normally enforced by database constraints and the map import."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import geometry
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.sources.tables import (
    APP_USERS,
    POLYGONS,
    REPORTS,
    SCORE_LOG,
    ZONE_EDGES,
    ZONES,
    Table,
)


class ForeignKey(NamedTuple):
    """A column that references the first column of ``target``."""

    table: Table
    column: str
    target: Table

    @property
    def label(self) -> str:
        return f"'{self.table.name}.{self.column}' AS reference"


FOREIGN_KEYS = [
    ForeignKey(REPORTS, "user_id", APP_USERS),
    ForeignKey(REPORTS, "zone_id", ZONES),
    ForeignKey(APP_USERS, "last_zone_id", ZONES),
    ForeignKey(ZONE_EDGES, "parent_id", ZONES),
    ForeignKey(ZONE_EDGES, "child_id", ZONES),
    ForeignKey(SCORE_LOG, "zone_id", ZONES),
    ForeignKey(ZONES, "osm_id", POLYGONS),
]
LINKED_TABLES = [REPORTS, APP_USERS, ZONES, ZONE_EDGES, SCORE_LOG, POLYGONS]


def find_orphan_rows(tables: dict[Table, DataFrame]) -> DataFrame:
    """Return the ``row_key``, ``reference`` and ``value`` of each foreign key violation."""

    def find_violations(key: ForeignKey) -> DataFrame:
        references = tables[key.table].selectExpr(
            key.label, f"{key.table.columns[0]} AS row_key", f"{key.column} AS value"
        )
        target_keys = tables[key.target].selectExpr(f"{key.target.columns[0]} AS value")
        return references.filter("value IS NOT NULL").join(
            target_keys, "value", "left_anti"
        )

    return union_all_by_name(find_violations(key) for key in FOREIGN_KEYS)


def summarize_orphans(tables: dict[Table, DataFrame], orphans: DataFrame) -> DataFrame:
    """Count the total, null and orphan rows and the distinct orphan values per foreign key."""
    totals = union_all_by_name(
        tables[key.table].selectExpr(
            key.label,
            "count(*) AS total_rows",
            f"count(*) - count({key.column}) AS null_rows",
        )
        for key in FOREIGN_KEYS
    )
    orphan_counts = orphans.groupBy("reference").agg(
        F.expr("count(*) AS orphan_rows"),
        F.expr("count(DISTINCT value) AS orphan_values"),
    )
    return totals.join(orphan_counts, "reference", "left").fillna(0)


def find_polygon_area_problems(
    polygons: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Find polygons with no geometry, no stored area, or mismatched stored and computed areas."""
    problem_sql = f"""CASE
        WHEN rings IS NULL THEN 'no_shape'
        WHEN way_area IS NULL THEN 'no_area'
        WHEN abs(way_area - true_area) > {float(tolerance)}D * true_area THEN 'mismatch' END"""
    # Explode instead of filtering so that Spark doesn't inline the area expression at every use.
    return polygons.withColumn("true_area", F.expr(geometry.area("rings"))).selectExpr(
        "osm_id",
        "part_no",
        f"explode(array_compact(array({problem_sql}))) AS problem",
        "way_area",
        "true_area",
    )
