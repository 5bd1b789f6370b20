"""Planar geometry as Spark SQL expressions, so that all geometry is processed in the JVM.

Every function takes and returns SQL strings. The expressions operate on these types:

rings
    A valid polygon: closed arrays of ``(x, y)``, the shell first and then the holes.
edge
    ``(x1, y1, x2, y2, opens_hole)``. After ``orient_rings``, the polygon's interior is to the left
    of each edge. ``opens_hole`` marks one edge of each hole.
"""

from __future__ import annotations

from typing import NamedTuple

from dwellmap.functions.sql_text import let, make_struct


class BoundingBox(NamedTuple):
    """SQL expressions for the bounds of a closed, axis-aligned rectangle."""

    min_x: str
    min_y: str
    max_x: str
    max_y: str

    @classmethod
    def of(cls, struct: str) -> BoundingBox:
        """Create a box from a struct, such as one returned by ``bounds``."""
        return cls(*(f"{struct}.{field}" for field in cls._fields))

    @classmethod
    def around(cls, edge: str) -> BoundingBox:
        """Create the bounding box of an edge."""
        xs = f"({edge}.x1, {edge}.x2)"
        ys = f"({edge}.y1, {edge}.y2)"
        return cls(f"least{xs}", f"least{ys}", f"greatest{xs}", f"greatest{ys}")

    @classmethod
    def at(cls, x: str, y: str) -> BoundingBox:
        """Create the bounding box of a single point."""
        return cls(x, y, x, y)

    def as_struct(self) -> str:
        """Return the box as a struct; the inverse of ``of``."""
        return make_struct(**self._asdict())

    def over_rows(self) -> BoundingBox:
        """Return the aggregate bounding box over all rows in a group."""
        west, south, east, north = self
        return BoundingBox(
            f"min({west})", f"min({south})", f"max({east})", f"max({north})"
        )

    def longer_side(self) -> str:
        """Return the greater of the box's width and height."""
        return f"greatest({self.max_x} - {self.min_x}, {self.max_y} - {self.min_y})"

    def meets(self, other: BoundingBox) -> str:
        """Test whether the two boxes intersect, boundaries included."""
        return f"""({self.min_x} <= {other.max_x} AND {other.min_x} <= {self.max_x}
            AND {self.min_y} <= {other.max_y} AND {other.min_y} <= {self.max_y})"""

    def holds(self, other: BoundingBox) -> str:
        """Test whether this box contains the other, boundaries included."""
        return f"""({self.min_x} <= {other.min_x} AND {other.max_x} <= {self.max_x}
            AND {self.min_y} <= {other.min_y} AND {other.max_y} <= {self.max_y})"""


def bounds(rings: str) -> str:
    """Return the polygon's bounding box as a struct."""
    xs = f"get({rings}, 0).x"
    ys = f"get({rings}, 0).y"
    box = BoundingBox(
        f"array_min({xs})", f"array_min({ys})", f"array_max({xs})", f"array_max({ys})"
    )
    return box.as_struct()


def signed_area(ring: str) -> str:
    """Return a ring's signed area, which is positive for counterclockwise winding.

    Measuring relative to the first vertex avoids catastrophic cancellation with large coordinates.
    """
    shoelace_term = f"({ring}[i].x - {ring}[0].x) * ({ring}[i + 1].y - {ring}[i - 1].y)"
    return f"(aggregate(sequence(1, size({ring}) - 2), 0D, (total, i) -> total + {shoelace_term}) / 2D)"


def area(rings: str) -> str:
    """Return the area of the shell minus that of the holes, regardless of winding order."""
    ring_areas = f"transform({rings}, (ring, n) -> IF(n = 0, 1D, -1D) * abs({signed_area('ring')}))"
    return f"aggregate({ring_areas}, 0D, (total, part) -> total + part)"


def length(ring: str) -> str:
    """Return the perimeter of a ring."""
    edge_length = f"hypot({ring}[i].x - {ring}[i - 1].x, {ring}[i].y - {ring}[i - 1].y)"
    return f"aggregate(sequence(1, size({ring}) - 1), 0D, (total, i) -> total + {edge_length})"


def orient_rings(rings: str) -> str:
    """Orient the shell counterclockwise and the holes clockwise."""
    is_oriented = f"({signed_area('ring')} > 0D) = (n = 0)"
    return f"transform({rings}, (ring, n) -> IF({is_oriented}, ring, reverse(ring)))"


def make_edge(start: str, end: str, opens_hole: str = "false") -> str:
    """Build an edge struct from two vertices."""
    coordinates = {
        "x1": f"{start}.x",
        "y1": f"{start}.y",
        "x2": f"{end}.x",
        "y2": f"{end}.y",
    }
    return make_struct(**coordinates, opens_hole=opens_hole)


def extract_edges(paths: str) -> str:
    """Return all edges of an array of paths, excluding zero-length edges."""
    all_edges = f"flatten(transform({paths}, path -> {path_to_edges('path')}))"
    return f"filter({all_edges}, step -> step.x1 != step.x2 OR step.y1 != step.y2)"


def path_to_edges(path: str) -> str:
    """Return the edges between consecutive vertices of a path."""
    return f"transform(slice({path}, 2, size({path})), (w, k) -> {make_edge(f'{path}[k]', 'w')})"


def split_into_arcs(rings: str, max_edges: int) -> str:
    """Split the rings into paths of at most ``max_edges`` edges."""
    start_indices = f"sequence(0, size(loop) - 2, {max_edges})"
    vertex_indices = f"sequence(start, least(start + {max_edges}, size(loop) - 1))"
    arc = f"transform({vertex_indices}, place -> loop[place])"
    return f"flatten(transform({rings}, loop -> transform({start_indices}, start -> {arc})))"


def segment_bounding_boxes(start: str, end: str, max_side_metres: str) -> str:
    """Cover a line segment with boxes whose sides are at most about ``max_side_metres``.

    The boxes are padded by 1 mm to absorb rounding error, but clamped to the segment's bounds.
    """
    longer_side = f"greatest(abs({end}.x - {start}.x), abs({end}.y - {start}.y))"
    lower_bounds, upper_bounds = [], []
    for a, b in ((f"{start}.{axis}", f"{end}.{axis}") for axis in "xy"):
        endpoints = ", ".join(
            f"{a} + ({b} - {a}) * {n} / steps" for n in ("(step - 1)", "step")
        )
        lower_bounds.append(f"greatest(least({endpoints}) - 0.001D, least({a}, {b}))")
        upper_bounds.append(
            f"least(greatest({endpoints}) + 0.001D, greatest({a}, {b}))"
        )
    boxes = f"transform(sequence(1, steps), step -> {BoundingBox(*lower_bounds, *upper_bounds).as_struct()})"
    return let("steps", f"greatest(ceil({longer_side} / {max_side_metres}), 1)", boxes)


def clip_rings(rings: str, axis: str, low: str, high: str) -> str:
    """Clip the rings to the range from ``low`` to ``high`` on the ``x`` or ``y`` axis.

    Each ring keeps its in-range vertices and gains one wherever it crosses a clip line (Sutherland
    and Hodgman, "Reentrant Polygon Clipping", 1974). Disjoint parts stay joined along the clip line.
    """
    other_axis = "y" if axis == "x" else "x"

    def intersect_clip_line(limit: str) -> str:
        start, end = f"loop[k].{axis}", f"w.{axis}"
        offset = f"(w.{other_axis} - loop[k].{other_axis}) * try_divide({limit} - {start}, {end} - {start})"
        vertex = {axis: limit, other_axis: f"loop[k].{other_axis} + {offset}"}
        is_crossed = (
            f"least({start}, {end}) < {limit} AND {limit} < greatest({start}, {end})"
        )
        return f"IF({is_crossed}, {make_struct(x=vertex['x'], y=vertex['y'])}, NULL)"

    is_increasing = f"loop[k].{axis} < w.{axis}"
    is_inside = f"{low} <= w.{axis} AND w.{axis} <= {high}"
    first_limit = f"IF({is_increasing}, {low}, {high})"
    second_limit = f"IF({is_increasing}, {high}, {low})"
    vertices = f"array({intersect_clip_line(first_limit)}, {intersect_clip_line(second_limit)}, IF({is_inside}, w, NULL))"
    path = f"array_compact(flatten(transform(slice(loop, 2, size(loop)), (w, k) -> {vertices})))"
    paths = f"filter(transform({rings}, loop -> {path}), path -> size(path) > 2)"
    return f"transform({paths}, path -> array_append(path, path[0]))"


def side_of_edge(edge: str, x: str, y: str) -> str:
    """Return a cross product: positive left of the edge's line, negative right of it, zero on it."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def on_edge(edge: str, x: str, y: str) -> str:
    """Test whether the point lies on the edge, endpoints included."""
    in_bounds = f"({edge}.x1 - {x}) * ({edge}.x2 - {x}) <= 0D AND ({edge}.y1 - {y}) * ({edge}.y2 - {y}) <= 0D"
    return f"({in_bounds} AND {side_of_edge(edge, x, y)} = 0D)"


def intersects_box(edge: str, box: BoundingBox) -> str:
    """Test whether the edge intersects the box, with a margin since false positives are harmless."""
    centre_offset = side_of_edge(
        edge, f"({box.min_x} + {box.max_x}) / 2D", f"({box.min_y} + {box.max_y}) / 2D"
    )
    projected_extent = f"""abs({edge}.x2 - {edge}.x1) * ({box.max_y} - {box.min_y} + 0.001D)
        + abs({edge}.y2 - {edge}.y1) * ({box.max_x} - {box.min_x} + 0.001D)"""
    return f"({BoundingBox.around(edge).meets(box)} AND 2D * abs({centre_offset}) <= {projected_extent})"


def crosses_north_ray(edge: str, x: str, y: str) -> str:
    """Test whether the edge crosses the ray cast north from a point that is not on the edge."""
    return f"(({edge}.x1 > {x}) != ({edge}.x2 > {x}) AND ({side_of_edge(edge, x, y)} < 0D) = ({edge}.x2 > {edge}.x1))"


def x_overlap_range(a: str, b: str) -> tuple[str, str]:
    """Return the ``(west, east)`` x range shared by two edges; they overlap if west < east."""
    box_a = BoundingBox.around(a)
    box_b = BoundingBox.around(b)
    return (
        f"greatest({box_a.min_x}, {box_b.min_x})",
        f"least({box_a.max_x}, {box_b.max_x})",
    )


def vertical_offset(a: str, b: str, x: str) -> str:
    """Return the signed height of edge ``a`` above edge ``b`` at an ``x`` that both edges span."""
    y_deltas = [
        f"({x} - {edge}.x1) * ({edge}.y2 - {edge}.y1) / ({edge}.x2 - {edge}.x1)"
        for edge in (a, b)
    ]
    return f"({a}.y1 - {b}.y1 + {y_deltas[0]} - {y_deltas[1]})"
