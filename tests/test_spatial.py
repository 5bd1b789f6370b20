import random
from itertools import combinations, product

import pytest

from dwellmap.operators import cover, overlay
from dwellmap.primitives import nearest, spatial
from dwellmap.sources.tables import POLYGONS, RINGS_TYPE, ZONES
from tests import mosaics
from tests.support import assert_same_rows, make_df, rectangle, ring

U_SHAPE = [
    ring((0, 0), (30, 0), (30, 30), (20, 30), (20, 10), (10, 10), (10, 30), (0, 30))
]
DONUT = [rectangle(0, 0, 30, 30), rectangle(10, 10, 20, 20)]

# Cover building to country scales, grid-aligned and unaligned edges, and large coordinate offsets.
COORDINATE_TRANSFORMS = {
    "sheds": lambda x, y: (x - 16_700_003, y / 8 - 1),
    "on_grid_lines": lambda x, y: (64 * x - 256, 64 * y - 256),
    "sheared_towns": lambda x, y: (700 * x + 333 * y - 5e3, 901 * y - 150 * x + 7e6),
    "mirrored_countries": lambda x, y: (9e3 * y - 2e3 * x, 3e5 * x + 1e3 * y - 1e6),
}
parametrize_transforms = pytest.mark.parametrize(
    "place", COORDINATE_TRANSFORMS.values(), ids=COORDINATE_TRANSFORMS
)


def make_shapes_df(spark, id_col, rings_by_id):
    return make_df(spark, f"{id_col} string, rings {RINGS_TYPE}", rings_by_id.items())


def make_mosaics_df(spark, id_col, shapes, rng, transform):
    return make_shapes_df(
        spark,
        id_col,
        {
            str(n): mosaics.mosaic_to_rings(rng, m, transform)
            for n, m in enumerate(shapes)
        },
    )


def test_containment_excludes_concavities_and_holes(spark):
    candidates = {
        "base": [rectangle(0, 0, 30, 10)],
        "left_arm": [rectangle(0, 0, 10, 30)],
        "spans_the_notch": [rectangle(5, 20, 25, 25)],
        "is_the_notch": [rectangle(10, 10, 20, 30)],
        "covers_the_hole": [rectangle(5, 5, 25, 25)],
        "is_the_hole": [rectangle(10, 10, 20, 20)],
        "circles_the_hole": [rectangle(5, 5, 25, 25), rectangle(9, 9, 21, 21)],
        "same_u": [U_SHAPE[0][::-1]],
        "no_shape": None,
    }
    containers = make_shapes_df(
        spark, "outer", {"u": U_SHAPE, "donut": DONUT, "no_shape": None}
    )
    assert_same_rows(
        spatial.join_polygons_within(
            make_shapes_df(spark, "inner", candidates), containers
        ),
        [
            *product(["base", "left_arm", "same_u"], ["u", "donut"]),
            ("spans_the_notch", "donut"),
            ("circles_the_hole", "donut"),
        ],
    )


def test_point_in_polygon_excludes_boundary_points(spark):
    coords = [
        (5.0, 10.0),
        (5.0, 10.0),
        (15.0, 25.0),
        (0.0, 5.0),
        (15.0, 15.0),
        (10.0, 15.0),
        (None, 5.0),
    ]
    containers = make_shapes_df(spark, "outer", {"u": U_SHAPE, "donut": DONUT})
    assert_same_rows(
        spatial.join_points_within(
            make_df(spark, "x double, y double", coords), containers.union(containers)
        ),
        [(5.0, 10.0, "u"), (5.0, 10.0, "donut")] * 2 + [(15.0, 25.0, "donut")],
    )


@parametrize_transforms
def test_containment_equals_set_inclusion(spark, place):
    rng = random.Random(str(place(1, 1)))
    shapes = mosaics.random_nested_mosaics(rng, side=4, count=120)
    assert_same_rows(
        spatial.join_polygons_within(
            *(
                make_mosaics_df(spark, id_col, shapes, rng, place)
                for id_col in ("inner", "outer")
            )
        ),
        [
            (str(i), str(j))
            for (i, a), (j, b) in product(enumerate(shapes), repeat=2)
            if a <= b
        ],
    )


@parametrize_transforms
def test_point_in_polygon_matches_mosaic_interior(spark, place):
    rng = random.Random(str(place(1, 1)))
    shapes = mosaics.random_nested_mosaics(rng, side=4, count=40)
    coords = [(x / 2, y / 2) for x in range(-1, 18) for y in range(-1, 18)]
    points = make_df(spark, "x double, y double", [place(*coord) for coord in coords])
    assert_same_rows(
        spatial.join_points_within(
            points, make_mosaics_df(spark, "outer", shapes, rng, place)
        ),
        [
            (*place(*coord), str(n))
            for coord, (n, mosaic) in product(coords, enumerate(shapes))
            if mosaics.is_strictly_inside(*coord, mosaic)
        ],
    )


def test_intersection_area_matches_shared_triangles(spark):
    rng = random.Random(5)
    shapes = mosaics.random_nested_mosaics(rng, side=4, count=50)
    parks = [
        {
            "osm_id": n,
            "part_no": 0,
            "leisure": "park",
            "rings": mosaics.mosaic_to_rings(
                rng, mosaic, lambda x, y: (x + 3 * y - 16e6, y + 7e6)
            ),
        }
        for n, mosaic in enumerate(shapes)
    ]
    assert_same_rows(
        overlay.find_overlapping_outdoor_pairs(make_df(spark, POLYGONS, parks)),
        [
            (i, 0, j, 0, float(len(a & b)))
            for (i, a), (j, b) in combinations(enumerate(shapes), 2)
            if len(a & b) > 1 and not (a <= b or b <= a)
        ],
    )


def test_box_join_returns_each_intersecting_pair_once_at_all_scales(spark):
    rng = random.Random(6)

    def make_random_box():
        step, width, height = (
            rng.choice([0, 64, 128, 512, 3000, 200_000]) for _ in range(3)
        )
        x, y = (rng.randint(-2, 2) * float(step) for _ in "xy")
        return {"min_x": x, "min_y": y, "max_x": x + width, "max_y": y + height}

    def intersects(a, b):
        return all(
            a[f"min_{v}"] <= b[f"max_{v}"] and b[f"min_{v}"] <= a[f"max_{v}"]
            for v in "xy"
        )

    box_type = "struct<min_x: double, min_y: double, max_x: double, max_y: double>"
    left, right = (
        list(enumerate(make_random_box() for _ in range(60))) for _ in range(2)
    )
    pairs = spatial.join_intersecting_boxes(
        make_df(spark, f"i int, a {box_type}", left),
        "a",
        make_df(spark, f"j int, b {box_type}", right),
        "b",
    )
    assert_same_rows(
        pairs.select("i", "j"),
        [(i, j) for i, a in left for j, b in right if intersects(a, b)],
    )


def test_knn_matches_brute_force_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    original_prune = nearest._promising

    def make_cluster(size: int, kind: str, west: float, side: int) -> list[tuple]:
        return [
            (kind, west + rng.randrange(side), float(rng.randrange(side)))
            for _ in range(size)
        ]

    def prune_spy(pairs, count):
        pair_counts.append(pairs.count())
        return original_prune(pairs, count)

    # Cover two distant clusters, distance ties, co-located venues, and rare and missing kinds.
    targets = (
        make_cluster(3000, "pub", 9e6, 500)
        + make_cluster(300, "gym", 0.0, 20)
        + make_cluster(500, "gym", 5.0, 1)
    )
    query_points = (
        make_cluster(300, "pub", 0.0, 500)
        + make_cluster(200, "gym", -9.0, 40)
        + make_cluster(3, "spa", 0.0, 9)
    )
    inputs = query_points, targets = [
        [(n, *row) for n, row in enumerate(rows + make_cluster(2, "zoo", -1e7, 10**7))]
        for rows in (query_points, targets)
    ]
    expected = []
    for n, kind, x, y in query_points:
        ranked = sorted(
            ((x - u) ** 2 + (y - v) ** 2, m) for m, k, u, v in targets if k == kind
        )
        expected += [
            (n, rank, m, dist_sq**0.5)
            for rank, (dist_sq, m) in enumerate(ranked[:3], 1)
        ]
    monkeypatch.setattr(nearest, "_promising", prune_spy)
    dfs = (
        make_df(spark, "id bigint, kind string, x double, y double", rows)
        for rows in inputs
    )
    assert_same_rows(nearest.find_k_nearest(*dfs, 3), expected)
    assert sum(pair_counts) < 300 * len(query_points)


def test_outdoor_cover_matches_union_area_of_overlapping_shapes(spark):
    rng = random.Random(8)
    transform = COORDINATE_TRANSFORMS["sheared_towns"]
    shapes = sorted(
        mosaics.random_nested_mosaics(rng, side=6, count=40), key=len, reverse=True
    )
    rows = [
        {
            "osm_id": n,
            "area": "yes" if n > 20 else None,
            "rings": mosaics.mosaic_to_rings(rng, mosaic, transform),
        }
        for n, mosaic in enumerate(shapes)
    ]
    zones = make_df(
        spark, ZONES, [{"zone_id": n, "osm_id": n, "is_big": False} for n in range(9)]
    )
    outdoor_triangles = set().union(*shapes[21:])
    triangle_area = 700 * 901 + 333 * 150
    assert_same_rows(
        cover.compute_outdoor_cover(zones, make_df(spark, POLYGONS, rows)),
        [
            (n, float(len(outdoor_triangles & shapes[n]) * triangle_area))
            for n in range(9)
        ],
    )
