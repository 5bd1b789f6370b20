"""Find adjacent zones and the length of their shared borders.

Two borders can overlap without having the same vertices, so each edge is first split at every
vertex that lies on it. Shared stretches then become *identical* segments, which can be matched with
an equi-join on their endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import geometry
from dwellmap.functions.geometry import BoundingBox
from dwellmap.functions.sql_text import make_struct
from dwellmap.operators.zones import get_zone_polygons, filter_small_zones
from dwellmap.primitives import spatial
from dwellmap.primitives.scratch import materialize


def find_shared_borders(zones: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the ``shared_length`` per pair of small-zone OSM ids, with ``osm_a < osm_b``."""
    border_edges = materialize(
        _extract_border_edges(get_zone_polygons(filter_small_zones(zones), polygons))
    )
    segments = border_edges.join(
        _split_edges_at_vertices(border_edges.select("edge").distinct()), "edge"
    )
    distinct_segments = segments.select("start", "finish", "osm_id").distinct()
    return (
        distinct_segments.withColumnRenamed("osm_id", "osm_a")
        .join(
            distinct_segments.withColumnRenamed("osm_id", "osm_b"), ["start", "finish"]
        )
        .filter("osm_a < osm_b")
        .groupBy("osm_a", "osm_b")
        .agg(
            F.expr(
                "sum(hypot(finish.x - start.x, finish.y - start.y)) AS shared_length"
            )
        )
    )


def build_zone_adjacency(zones: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the pairs of small zones that share a border, with ``zone_a < zone_b``."""
    small_zones = filter_small_zones(zones)
    return (
        find_shared_borders(zones, polygons)
        .join(small_zones.selectExpr("osm_id AS osm_a", "zone_id AS one"), "osm_a")
        .join(small_zones.selectExpr("osm_id AS osm_b", "zone_id AS other"), "osm_b")
        .selectExpr(
            "least(one, other) AS zone_a",
            "greatest(one, other) AS zone_b",
            "shared_length",
        )
    )


def _extract_border_edges(shapes: DataFrame) -> DataFrame:
    """Return the distinct edges per OSM id, normalised so that the smaller endpoint comes first."""
    endpoints_sql = ", ".join(
        make_struct(x=f"edge.x{i}", y=f"edge.y{i}") for i in (1, 2)
    )
    canonical_edge = geometry.make_edge(
        f"least({endpoints_sql})", f"greatest({endpoints_sql})"
    )
    edges = spatial.explode_edges(shapes.select("osm_id", "rings"))
    return edges.selectExpr("osm_id", f"{canonical_edge} AS edge").distinct()


def _split_edges_at_vertices(edges: DataFrame) -> DataFrame:
    """Split each ``edge`` into ``start``-``finish`` segments at every vertex that lies on it."""
    vertices = (
        edges.selectExpr("stack(2, edge.x1, edge.y1, edge.x2, edge.y2) AS (x, y)")
        .distinct()
        .withColumn("spot", F.expr(BoundingBox.at("x", "y").as_struct()))
    )
    edges_with_bbox = edges.withColumn(
        "span", F.expr(BoundingBox.around("edge").as_struct())
    )
    return (
        spatial.join_intersecting_taller_boxes(
            vertices, "spot", edges_with_bbox, "span"
        )
        .filter(f"{geometry.side_of_edge('edge', 'x', 'y')} = 0")
        .selectExpr("edge", "struct(x, y) AS start")
        .withColumn(
            "finish", F.lead("start").over(Window.partitionBy("edge").orderBy("start"))
        )
        .filter("finish IS NOT NULL")
    )
