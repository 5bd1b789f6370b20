"""Maintenance operators for the app's tables: zone deduplication and live user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators.habits import get_last_seen
from dwellmap.primitives.relational import join_totals


def find_duplicate_zones(zones: DataFrame) -> DataFrame:
    """Map each duplicate (``removed_id``) to the lowest zone id (``survivor_id``) for its OSM id."""
    survivors = zones.groupBy("osm_id").agg(F.expr("min(zone_id) AS survivor_id"))
    duplicates = join_totals(zones, survivors, "osm_id").filter(
        "zone_id != survivor_id"
    )
    return duplicates.selectExpr("zone_id AS removed_id", "survivor_id")


def remap_zone_ids(df: DataFrame, zone_col: str, duplicates: DataFrame) -> DataFrame:
    """Replace each removed zone id in ``zone_col`` with its ``survivor_id``."""
    joined = df.join(
        duplicates.withColumnRenamed("removed_id", zone_col), zone_col, "left"
    )
    return joined.withColumn(zone_col, F.coalesce("survivor_id", zone_col)).select(
        *df.columns
    )


def remap_links(edges: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap both endpoints of each edge, then drop self-loops and duplicate edges."""
    for endpoint_col in ("parent_id", "child_id"):
        edges = remap_zone_ids(edges, endpoint_col, duplicates)
    grouped_edges = edges.filter("parent_id != child_id").groupBy(
        "parent_id", "child_id"
    )
    return grouped_edges.agg(F.expr("min(edge_id) AS edge_id"))


def with_last_zones(
    users: DataFrame, reports: DataFrame, zones: DataFrame
) -> DataFrame:
    """Set each user's ``last_zone_id`` from their latest report in a stored zone, if any."""
    last_seen = get_last_seen(
        reports.join(zones.select("zone_id"), "zone_id", "left_semi")
    )
    joined = users.join(last_seen, "user_id", "left")
    updated_users = joined.withColumn(
        "last_zone_id", F.coalesce("zone_id", "last_zone_id")
    )
    return updated_users.select(*users.columns)


def count_by_zone(df: DataFrame, zone_col: str, count_col: str) -> DataFrame:
    """Count rows per ``zone_col`` value, returning ``zone_id`` and a ``count_col`` column."""
    return df.groupBy(F.col(zone_col).alias("zone_id")).agg(
        F.count("*").alias(count_col)
    )


def with_live_counts(zones: DataFrame, users: DataFrame) -> DataFrame:
    """Set each zone's ``live_count`` to the number of users last seen in it."""
    counts = count_by_zone(users, "last_zone_id", "live_count")
    zones_with_counts = zones.drop("live_count").join(counts, "zone_id", "left")
    return zones_with_counts.fillna(0, ["live_count"]).select(*zones.columns)
