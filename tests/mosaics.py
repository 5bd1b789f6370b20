"""Random valid polygons whose geometry is known exactly.

Each unit square is split into four triangles, and a mosaic is a connected set of them. Containment
reduces to set inclusion and area to a triangle count, while the polygons still have concavities,
holes and many shared edges. Vertices are in half units, so the centre of a square also has integer
coordinates.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from tests.support import ring

Corner = tuple[int, int]
Triangle = tuple[int, int, int]
Mosaic = frozenset[Triangle]


def corners(triangle: Triangle) -> list[Corner]:
    """Return the vertices of a square's south, east, north or west triangle, counterclockwise."""
    x, y, side = triangle
    square = [
        (2 * x, 2 * y),
        (2 * x + 2, 2 * y),
        (2 * x + 2, 2 * y + 2),
        (2 * x, 2 * y + 2),
    ]
    return [square[side], square[(side + 1) % 4], (2 * x + 1, 2 * y + 1)]


def random_mosaic(rng: random.Random, region: Mosaic, size: int) -> Mosaic:
    """Return a random connected subset of ``region``."""
    mosaic = {rng.choice(sorted(region))}
    while len(mosaic) < size:
        frontier = {
            neighbour
            for triangle in mosaic
            for neighbour in _get_adjacent_triangles(triangle)
        } & region - mosaic
        if not frontier:
            break
        mosaic.add(rng.choice(sorted(frontier)))
    return frozenset(mosaic)


def random_nested_mosaics(rng: random.Random, side: int, count: int) -> list[Mosaic]:
    """Generate mosaics on a square grid, many fully or almost contained in an earlier one."""
    grid = frozenset(
        (x, y, n) for x in range(side) for y in range(side) for n in range(4)
    )
    mosaics = [grid]
    while len(mosaics) < count:
        region = max(rng.choices(mosaics, k=2), key=len) | random_mosaic(
            rng, grid, rng.choice([1, 1, 6])
        )
        mosaics.append(
            random_mosaic(
                rng,
                region,
                rng.choice([1, 3, 8, len(region) // 2, len(region) - 2, len(region)]),
            )
        )
    return mosaics


def mosaic_to_rings(
    rng: random.Random, mosaic: Mosaic, transform: Callable[..., tuple[float, float]]
) -> list:
    """Convert a mosaic to polygon rings.

    Winding order and start vertex are random, and some vertices are collinear or duplicated.
    """
    rings = []
    for loop in sorted(
        _trace_boundary_loops(mosaic), key=_twice_signed_area, reverse=True
    ):
        triples = zip(loop[-1:] + loop[:-1], loop, loop[1:] + loop[:1])
        vertices = [
            b
            for a, b, c in triples
            if _twice_signed_area([a, b, c]) or rng.random() < 0.2
        ]
        vertices = [
            vertex for vertex in vertices for _ in range(1 + (rng.random() < 0.03))
        ]
        start = rng.randrange(len(vertices))
        vertices = (vertices[start:] + vertices[:start])[:: rng.choice([1, -1])]
        rings.append(ring(*(transform(*vertex) for vertex in vertices)))
    return rings


def is_strictly_inside(x: float, y: float, mosaic: Mosaic) -> bool:
    """Return whether every triangle that intersects the point belongs to the mosaic."""
    candidates = [
        (int(x // 2) + dx, int(y // 2) + dy, n)
        for dx in (-1, 0)
        for dy in (-1, 0)
        for n in range(4)
    ]

    def intersects_point(triangle: Triangle) -> bool:
        a, b, c = corners(triangle)
        return all(
            _twice_signed_area([p, q, (x, y)]) >= 0 for p, q in ((a, b), (b, c), (c, a))
        )

    return all(
        triangle in mosaic for triangle in candidates if intersects_point(triangle)
    )


def _get_adjacent_triangles(triangle: Triangle) -> list[Triangle]:
    x, y, side = triangle
    dx, dy = [(0, -1), (1, 0), (0, 1), (-1, 0)][side]
    return [
        (x, y, (side + 1) % 4),
        (x, y, (side + 3) % 4),
        (x + dx, y + dy, (side + 2) % 4),
    ]


def _trace_boundary_loops(mosaic: Mosaic) -> list[list[Corner]]:
    edges = {(c[n], c[(n + 1) % 3]) for c in map(corners, mosaic) for n in range(3)}
    successors: dict[Corner, list[Corner]] = {}
    for start, end in sorted(edge for edge in edges if edge[::-1] not in edges):
        successors.setdefault(start, []).append(end)
    loops = []
    for start_vertex in successors:
        path = [start_vertex]
        while successors[path[-1]]:
            vertex = successors[path[-1]].pop()
            if vertex in path:
                loops.append(path[path.index(vertex) :])
                del path[path.index(vertex) :]
            path.append(vertex)
    return loops


def _twice_signed_area(loop: list) -> float:
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(loop, loop[1:] + loop[:1]))
