"""Exact point-in-polygon and polygon-in-polygon predicates, built as SQL strings.

The containing polygon is passed as a *patch*: the data needed to test it within one rectangular
window. Under the even-odd rule, a point is inside a polygon if a path from it to infinity crosses
the boundary an odd number of times. A patch uses the path that runs to the window's ``east`` side
and then north, and stores the ``edges`` that intersect the window. Every other edge is crossed by
either all such paths or none, so those edges are summarised by the parity bit ``odd``.

The predicates compare input coordinates and the signs of cross products of their differences. There
is no snapping or tolerance, so shared boundaries are detected exactly.
"""

from __future__ import annotations

from dwellmap.functions import geometry
from dwellmap.functions.geometry import BoundingBox, on_edge, side_of_edge
from dwellmap.functions.sql_text import let, make_struct


def contains_point(patch: str, x: str, y: str) -> str:
    """Test whether a point in the patch's window is strictly inside: not on an edge or in a hole."""
    return f"({_point_in_polygon(patch, x, y)} AND NOT {_on_boundary(patch, x, y)})"


def covers_arc(patch: str, arc: str, window: BoundingBox) -> str:
    """Test whether the patch's polygon covers an arc of an oriented ring within the window.

    If the arc starts in the window, it must start inside the polygon or on its boundary. It must
    also not exit where it meets the boundary. The whole arc is covered if this holds for each of a
    set of windows that together contain it. Edges shared by both boundaries, which are common
    between neighbours, are excluded first; the arc can only exit through the remaining edges.
    """
    start = (f"{arc}[0].x", f"{arc}[0].y")
    starts_inside = f"""NOT {window.holds(BoundingBox.at(*start))}
        OR {_point_in_polygon(patch, *start)} OR {_on_boundary(patch, *start)}"""
    all_edges_covered = f"""forall(own, e -> size({_filter_edges_by_bbox("e", "rest")}) = 0
        OR array_contains({patch}.edges, e) OR {_covers_edge(patch, "e", window)})"""
    bbox_intersects = BoundingBox.around("g").meets(BoundingBox.of("reach"))
    unshared_edges = let(
        "reach",
        geometry.bounds(f"array({arc})"),
        f"filter({patch}.edges, g -> {bbox_intersects} AND NOT array_contains(own, g))",
    )
    stays_inside = let(
        "own",
        geometry.extract_edges(f"array({arc})"),
        let("rest", unshared_edges, all_edges_covered),
    )
    return f"(({starts_inside}) AND {stays_inside})"


def surrounds_hole(patch: str, rings: str) -> str:
    """Test whether a shape encloses a hole of the patch's polygon.

    The polygon must cover the shape's entire boundary. That boundary then never enters a hole, so
    testing one edge per hole is enough.
    """
    shape_patch = make_struct(
        edges=geometry.extract_edges(rings), east="double('inf')", odd="false"
    )
    encloses_hole = let(
        "shape",
        shape_patch,
        f"exists(holes, h -> {_intersects_interior('h', 'shape')})",
    )
    hole_edges = f"filter({patch}.edges, h -> h.opens_hole)"
    return let("holes", hole_edges, f"size(holes) > 0 AND {encloses_hole}")


def _covers_edge(patch: str, edge: str, window: BoundingBox) -> str:
    """Test whether the patch's polygon covers an edge within the window.

    The edge must not cross the boundary, and must point inwards wherever it touches the boundary.
    """
    vertices = f"transform(met, t -> {make_struct(x='t.x1', y='t.y1')})"
    needs_check = f"""{on_edge(edge, "v.x", "v.y")} AND (v.x != {edge}.x2 OR v.y != {edge}.y2)
        AND {window.holds(BoundingBox.at("v.x", "v.y"))}"""
    candidate_points = (
        f"array_union({vertices}, array({make_struct(x=f'{edge}.x1', y=f'{edge}.y1')}))"
    )
    return let(
        "met",
        _filter_edges_by_bbox(edge, f"{patch}.edges"),
        f"""NOT exists(met, m -> {_edges_cross(edge, "m")})
        AND forall({candidate_points}, v -> NOT ({needs_check}) OR {_points_inward(edge, "v", "met")})""",
    )


def _points_inward(edge: str, vertex: str, boundary_edges: str) -> str:
    """Test whether an edge continues from a vertex into the polygon or forwards along its boundary.

    Around a boundary point, the interior starts counterclockwise of each outgoing boundary edge and
    ends at an incoming one, so the nearest edge clockwise must be outgoing. Whether an angle is
    zero, and its direction, depend only on signs.
    """
    is_collinear = " AND ".join(
        f"{side_of_edge(edge, f'b.x{end}', f'b.y{end}')} = 0D" for end in (1, 2)
    )
    cross_product = (
        f"IF({is_collinear}, 0D, {side_of_edge('b', f'{edge}.x2', f'{edge}.y2')})"
    )
    dot_product = f"(b.x2 - b.x1) * ({edge}.x2 - {edge}.x1) + (b.y2 - b.y1) * ({edge}.y2 - {edge}.y1)"
    # An edge emits a forward ray unless it ends at the vertex, and a backward ray unless it starts there.
    directions = f"""CASE WHEN b.x1 = {vertex}.x AND b.y1 = {vertex}.y THEN array(1D)
        WHEN b.x2 = {vertex}.x AND b.y2 = {vertex}.y THEN array(-1D) ELSE array(1D, -1D) END"""
    ray = let(
        "turn",
        f"atan2(way * {cross_product}, way * ({dot_product}))",
        "(turn < 0D, turn, way > 0D)",
    )
    rays = f"""flatten(transform(filter({boundary_edges}, b -> {on_edge("b", f"{vertex}.x", f"{vertex}.y")}),
        b -> transform({directions}, way -> {ray})))"""
    return f"(array_min({rays}).col3 IS NOT FALSE)"


def _intersects_interior(edge: str, patch: str) -> str:
    """Test whether an edge that crosses no patch edge is partly in the polygon's interior."""
    is_off_boundary = f"size({_overlapping_edges('piece', f'{patch}.edges')}) = 0"
    is_inside = f"{is_off_boundary} AND {_midpoint_in_polygon(patch, 'piece')}"
    return f"exists({_split_edge(edge, f'{patch}.edges')}, piece -> {is_inside})"


def _point_in_polygon(patch: str, x: str, y: str) -> str:
    """Apply the ray-casting test to a point in the patch's window; undefined on the boundary.

    An edge crosses the east-then-north path if it crosses a straight eastward ray, except that each
    endpoint in the quadrant between the two flips the result.
    """
    crosses_east_ray = f"((c.y1 > {y}) != (c.y2 > {y}) AND ({side_of_edge('c', x, y)} > 0D) = (c.y2 > c.y1))"
    in_quadrant = [f"(c.x{end} > {patch}.east AND c.y{end} > {y})" for end in (1, 2)]
    crosses_path = f"{crosses_east_ray} != ({in_quadrant[0]} != {in_quadrant[1]})"
    return (
        f"({patch}.odd != (size(filter({patch}.edges, c -> {crosses_path})) % 2 = 1))"
    )


def _midpoint_in_polygon(patch: str, segment: str) -> str:
    midpoint = make_struct(
        x=f"({segment}.x1 + {segment}.x2) / 2D", y=f"({segment}.y1 + {segment}.y2) / 2D"
    )
    return let("middle", midpoint, _point_in_polygon(patch, "middle.x", "middle.y"))


def _on_boundary(patch: str, x: str, y: str) -> str:
    return f"exists({patch}.edges, rim -> {on_edge('rim', x, y)})"


def _edges_cross(a: str, b: str) -> str:
    """Test whether two edges cross at a point that is not an endpoint of either."""
    return " AND ".join(
        f"{side_of_edge(line, f'{segment}.x1', f'{segment}.y1')} * {side_of_edge(line, f'{segment}.x2', f'{segment}.y2')} < 0D"
        for line, segment in ((a, b), (b, a))
    )


def _split_edge(edge: str, other_edges: str) -> str:
    """Split an edge at every vertex of ``other_edges`` that lies on it."""
    endpoints = ", ".join(
        make_struct(x=f"{edge}.x{end}", y=f"{edge}.y{end}") for end in (1, 2)
    )
    touching_edges = f"filter({other_edges}, t -> {on_edge(edge, 't.x1', 't.y1')})"
    vertices = f"transform({touching_edges}, t -> {make_struct(x='t.x1', y='t.y1')})"
    split_points = f"sort_array(array_union(array({endpoints}), {vertices}))"
    return let("stops", split_points, geometry.path_to_edges("stops"))


def _overlapping_edges(segment: str, other_edges: str) -> str:
    contains_endpoints = " AND ".join(
        on_edge("a", f"{segment}.x{end}", f"{segment}.y{end}") for end in (1, 2)
    )
    return f"filter({other_edges}, a -> {contains_endpoints})"


def _filter_edges_by_bbox(edge: str, other_edges: str) -> str:
    """Return the ``other_edges`` whose bounding box intersects that of ``edge``."""
    bbox_intersects = """(o.x1 <= span.max_x OR o.x2 <= span.max_x)
        AND (o.x1 >= span.min_x OR o.x2 >= span.min_x)
        AND (o.y1 <= span.max_y OR o.y2 <= span.max_y)
        AND (o.y1 >= span.min_y OR o.y2 >= span.min_y)"""
    return let(
        "span",
        BoundingBox.around(edge).as_struct(),
        f"filter({other_edges}, o -> {bbox_intersects})",
    )
