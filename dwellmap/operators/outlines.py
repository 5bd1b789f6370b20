"""Simplify zone outlines for mobile clients and coarse lookups."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators.zones import get_zone_polygons
from dwellmap.sources.tables import RINGS_TYPE

# Pickle the UDF helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_RING_VERTICES = 4


def simplify_outlines(
    zones: DataFrame, polygons: DataFrame, tolerance: float = 25.0
) -> DataFrame:
    """Simplify zone polygons with Douglas-Peucker, to within ``tolerance`` metres.

    ``vertices`` and ``kept`` are the vertex counts before and after. No ring is dropped.
    """

    @F.arrow_udf(RINGS_TYPE)
    def simplify(shapes: pa.Array) -> pa.Array:
        return _simplify_shapes(shapes, tolerance)

    return (
        get_zone_polygons(zones, polygons)
        .select("osm_id", "part_no", "rings")
        .hint("rebalance")
        .withColumns(
            {"vertices": F.expr("size(flatten(rings))"), "rings": simplify("rings")}
        )
        .selectExpr(
            "osm_id", "part_no", "vertices", "size(flatten(rings)) AS kept", "rings"
        )
    )


def _simplify_shapes(shapes: pa.Array, tolerance: float) -> pa.Array:
    rings = shapes.flatten()
    vertices = rings.flatten()
    points = vertices.field("x").to_numpy() + 1j * vertices.field("y").to_numpy()
    ring_offsets = _lengths_to_offsets(rings.value_lengths())
    keep_mask = np.zeros(len(points), dtype=bool)
    for start, stop in zip(ring_offsets[:-1], ring_offsets[1:]):
        keep_mask[start:stop][_douglas_peucker(points[start:stop], tolerance)] = True
    simplified_rings = pa.ListArray.from_arrays(
        _lengths_to_offsets(keep_mask)[ring_offsets], vertices.filter(keep_mask)
    )
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(shapes.value_lengths()), simplified_rings
    )


def _lengths_to_offsets(lengths: pa.Array | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _douglas_peucker(ring: np.ndarray, tolerance: float) -> list[int]:
    """Return the vertex indices to keep in a closed ring of complex coordinates.

    The segment with the largest deviation is split first.
    """
    kept_indices = [0, len(ring) - 1]
    segments = _find_farthest_vertex(ring, 0, len(ring) - 1)
    while segments and (
        max(segments)[0] > tolerance or len(kept_indices) < _MIN_RING_VERTICES
    ):
        segments.remove(worst_segment := max(segments))
        _, first, split_index, last = worst_segment
        kept_indices.append(split_index)
        segments += _find_farthest_vertex(
            ring, first, split_index
        ) + _find_farthest_vertex(ring, split_index, last)
    return kept_indices


def _find_farthest_vertex(
    ring: np.ndarray, first: int, last: int
) -> list[tuple[float, int, int, int]]:
    """Find the vertex between two indices that is farthest from the segment joining them.

    Return ``[(distance, first, index, last)]``, or an empty list if no vertex lies between them.
    """
    if last - first < 2:
        return []
    offsets = ring[first + 1 : last] - ring[first]
    chord = ring[last] - ring[first]
    projections = np.clip((offsets / chord).real, 0, 1) if chord else 0
    distances = np.abs(offsets - projections * chord)
    max_index = int(distances.argmax())
    return [(float(distances[max_index]), first, first + 1 + max_index, last)]
