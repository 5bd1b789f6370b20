"""Find partially overlapping outdoor features, which the full-containment nesting rule misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import geometry
from dwellmap.functions.geometry import BoundingBox
from dwellmap.functions.tags import is_outdoor
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import TagLists

# Well above the floating-point error of an area, and well below map resolution.
_AREA_TOLERANCE = 1e-7
_VERTICES_PER_STRIP = 16


def find_overlapping_outdoor_pairs(
    polygons: DataFrame, min_area: float = 1.0, tags: TagLists = TagLists()
) -> DataFrame:
    """Return outdoor feature pairs that overlap by more than ``min_area``, excluding containment."""
    outdoor = spatial.with_bounds(polygons.filter(is_outdoor(tags)), "box")
    outdoor = outdoor.withColumn("shape", spatial.shape_key())
    shapes = outdoor.select("shape", "rings")
    areas, nested = materialize_all(
        polygons.sparkSession,
        lambda: _compute_intersection_areas(outdoor).filter(
            F.col("shared_area") > min_area + _AREA_TOLERANCE
        ),
        lambda: spatial.join_polygons_within(
            shapes, shapes.toDF("outer", "rings"), "shape != outer"
        ),
    )
    symmetric_nested = nested.selectExpr(
        "stack(2, shape, outer, outer, shape) AS (a_shape, b_shape)"
    )
    overlaps = areas.join(symmetric_nested, ["a_shape", "b_shape"], "left_anti")
    for side in "ab":
        feature_ids = outdoor.selectExpr(
            f"shape AS {side}_shape", f"struct(osm_id, part_no) AS {side}"
        )
        overlaps = overlaps.join(feature_ids, f"{side}_shape")
    return overlaps.filter("a.osm_id != b.osm_id").selectExpr(
        "least(a, b).osm_id AS a_osm_id",
        "least(a, b).part_no AS a_part_no",
        "greatest(a, b).osm_id AS b_osm_id",
        "greatest(a, b).part_no AS b_part_no",
        "shared_area",
    )


def _compute_intersection_areas(shapes: DataFrame) -> DataFrame:
    """Compute ``shared_area`` for each pair of distinct shapes whose bounding boxes intersect.

    A polygon is a signed sum of the regions above its edges. Expanding the product of two such sums
    gives, for each pair of edges with overlapping x ranges, half the signed area between them. This
    is continuous in the coordinates, so shared edges and touching vertices need no special cases.
    """
    min_x, max_x = geometry.x_overlap_range("a", "b")
    mean_gap = """IF(at_west * at_east >= 0, abs(at_west + at_east),
        (at_west * at_west + at_east * at_east) / abs(at_west - at_east)) / 2"""
    return (
        _join_edges_by_strip(materialize(_neighbours(shapes)))
        # Deduplicate edge pairs across strips: keep only the strip where their x overlap starts.
        .filter(f"{min_x} < {max_x} AND strip = {_strip_index_sql(min_x)}")
        .selectExpr(
            "a_shape",
            "b_shape",
            f"IF((a.x2 > a.x1) = (b.x2 > b.x1), -0.5D, 0.5D) * ({max_x} - {min_x}) AS signed_width",
            f"{geometry.vertical_offset('a', 'b', min_x)} AS at_west",
            f"{geometry.vertical_offset('a', 'b', max_x)} AS at_east",
        )
        .groupBy("a_shape", "b_shape")
        .agg(F.expr(f"sum(signed_width * {mean_gap}) AS shared_area"))
    )


def _join_edges_by_strip(pairs: DataFrame) -> DataFrame:
    """Join the edges ``a`` and ``b`` of each shape pair that overlap the same vertical ``strip``.

    The shapes' shared x range is divided into one strip per ``_VERTICES_PER_STRIP`` vertices.
    """
    min_x = "greatest(a_box.min_x, b_box.min_x)"
    max_x = "least(a_box.max_x, b_box.max_x)"
    num_strips = (
        f"ceil(size(flatten(concat(a_rings, b_rings))) / {_VERTICES_PER_STRIP})"
    )
    join_keys = ["a_shape", "b_shape", "strip"]

    def explode_edges_to_strips(side: str) -> DataFrame:
        edge_box = BoundingBox.around("edge")
        start_x = f"greatest({edge_box.min_x}, origin)"
        end_x = f"least({edge_box.max_x}, far_side)"
        outlines = pairs.filter(f"{min_x} < {max_x}").selectExpr(
            *join_keys[:2],
            f"{min_x} AS origin",
            f"{max_x} AS far_side",
            f"({max_x} - {min_x}) / {num_strips} AS strip_width",
            f"{side}_rings AS rings",
        )
        return (
            spatial.explode_edges(outlines)
            .filter(f"{start_x} < {end_x}")
            .selectExpr(
                "*",
                f"explode(sequence({_strip_index_sql(start_x)}, {_strip_index_sql(end_x)})) AS strip",
            )
            .withColumnRenamed("edge", side)
        )

    return explode_edges_to_strips("a").join(
        explode_edges_to_strips("b").select(*join_keys, "b").hint("merge"), join_keys
    )


def _strip_index_sql(x: str) -> str:
    return f"floor(({x} - origin) / strip_width)"


def _neighbours(shapes: DataFrame) -> DataFrame:
    """Return pairs of distinct shapes whose bounding boxes intersect, with oriented rings.

    ``b`` is the taller shape of each pair.
    """
    boxes = shapes.select("shape", "box").distinct()
    boxes = boxes.selectExpr(
        "*", "struct(box.max_y - box.min_y AS height, shape) AS rank"
    )
    outlines = shapes.dropDuplicates(["shape"]).selectExpr(
        "shape", geometry.orient_rings("rings")
    )
    shorter = boxes.toDF("a_shape", "a_box", "a_rank")
    taller = boxes.toDF("b_shape", "b_box", "b_rank")
    return (
        spatial.join_intersecting_taller_boxes(shorter, "a_box", taller, "b_box")
        .filter("a_rank < b_rank")
        .join(outlines.toDF("b_shape", "b_rings").hint("merge"), "b_shape")
        .join(outlines.toDF("a_shape", "a_rings").hint("merge"), "a_shape")
    )
