"""Tests for land use, cover and outlines against hand-computed results and exact geometry."""

import math

import pytest

from dwellmap.operators import borders, cover, landuse, open_ground
from dwellmap.queries import maps, maps_sql
from dwellmap.rules import RatioRules, TagLists
from dwellmap.sources.tables import POINTS, POLYGONS, ZONES
from tests.support import (
    assert_same_rows,
    block,
    get_dataset_path,
    make_df,
    ring,
    collect_sorted_rows,
    run_sql,
)

NEIGHBOURHOOD = [
    block(-100, (0, 0, 100, 100), place="neighbourhood"),
    block(1, (10, 10, 20, 20), building="house"),
    block(2, (30, 10, 40, 30), building="yes"),
    block(3, (50, 10, 60, 15), building="retail"),
    block(4, (70, 10, 90, 25), building="yes"),
    block(5, (10, 30, 20, 45), building="apartments"),
    block(6, (95, 10, 105, 20), building="house"),
    block(11, (0, 50, 40, 90), leisure="park"),
    block(12, (5, 55, 15, 65), leisure="playground"),
    block(13, (30, 80, 50, 100), landuse="grass"),
    block(14, (60, 50, 70, 60), landuse="orchard"),
    block(15, (80, 60, 120, 100), leisure="park"),
    block(16, (85, 65, 95, 75), leisure="pitch"),
    block(17, (60, 70, 65, 80), natural_tag="water"),
    block(18, (60, 70, 65, 80), natural_tag="water"),
]
SAMPLE_POINTS = [
    {"osm_id": 1, "x": 15.0, "y": 15.0, "shop": "kiosk"},
    {"osm_id": 2, "x": 35.0, "y": 20.0},
    {"osm_id": 3, "x": 50.0, "y": 12.0, "shop": "bakery"},
    {"osm_id": 4, "x": 80.0, "y": 20.0, "amenity": "cafe"},
    {"osm_id": 5, "x": 15.0, "y": 35.0, "office": ""},
]


@pytest.fixture(scope="module")
def zone(spark):
    return make_df(spark, ZONES, [{"zone_id": 1, "osm_id": -100, "is_big": False}])


def test_nesting_ignores_outdoor_features_far_from_small_zones(spark, zone):
    distant_features = [
        block(21, (50_000, 0, 50_100, 100), leisure="park"),
        block(22, (50_010, 10, 50_020, 20), leisure="playground"),
    ]
    baseline_df, with_distant_df = (
        open_ground._get_outdoor_features_and_nesting(
            zone, make_df(spark, POLYGONS, rows), TagLists()
        )[1]
        for rows in (NEIGHBOURHOOD, NEIGHBOURHOOD + distant_features)
    )
    assert baseline_df.count() == 2
    assert_same_rows(with_distant_df, baseline_df)


@pytest.mark.parametrize(
    ("left_out", "rules", "expected"),
    [
        ((), RatioRules(), (2200, 700, 1350, 1647.5 / 4250)),
        ((), RatioRules(plain_areas=True), (2200, 350, 450, 1317.5 / 3000)),
        ((4, 5), RatioRules(), (2200, None, None, None)),
        ((4, 5), RatioRules(plain_areas=True), (2200, 350, 0, 1205 / 2550)),
        (
            (),
            RatioRules(1, 0, 0, True, TagLists(poi_columns=("office",))),
            (2200, 650, 150, 2200 / 3000),
        ),
    ],
)
def test_zone_ratio(spark, zone, left_out, rules, expected):
    polygons_df = make_df(
        spark, POLYGONS, [row for row in NEIGHBOURHOOD if row["osm_id"] not in left_out]
    )
    assert_same_rows(
        landuse.zone_ratios(
            zone, polygons_df, make_df(spark, POINTS, SAMPLE_POINTS), rules
        ),
        [(1, *expected)],
    )


def test_tags_match_exactly(spark):
    outdoor_tags = [
        {"landuse": "orcahrd"},
        {"landuse": "greenfield;x"},
        {"natural_tag": ""},
        {"place": "farm"},
    ]
    non_outdoor_tags = [
        {"landuse": "orchard"},
        {"landuse": "allotments"},
        {"leisure": "park "},
        {"leisure": "park", "building": "no"},
        {"leisure": "park", "boundary": "protected_area"},
    ]
    rows = [
        {"osm_id": n, **tags} for n, tags in enumerate(outdoor_tags + non_outdoor_tags)
    ]
    classified_df = landuse.classify_polygons(make_df(spark, POLYGONS, rows))
    assert_same_rows(
        classified_df.filter("is_outdoor").select("osm_id"),
        [(n,) for n in range(len(outdoor_tags))],
    )


def test_adjacency_detects_shared_borders_without_shared_vertices(spark):
    shapes = [
        block(1, (0, 0, 10, 1000)),
        block(1, (0, 0, 10, 500), part_no=1),
        block(2, (10, 300, 20, 700)),
        block(3, (10, 1000, 20, 1010)),
    ]
    zones_df = make_df(
        spark, ZONES, [{"zone_id": n, "osm_id": n, "is_big": False} for n in (1, 2, 3)]
    )
    assert_same_rows(
        borders.build_zone_adjacency(zones_df, make_df(spark, POLYGONS, shapes)),
        [(1, 2, 400.0)],
    )


def test_cover_handles_thin_strips_and_shallow_angle_intersections(spark, zone):
    shapes = [
        block(-100, (0, 0, 1000, 1000)),
        *(
            block(n, (-50, 31 * n, 2000, 31 * n + 1), landuse="grass")
            for n in range(1, 11)
        ),
        {
            "osm_id": 20,
            "area": "yes",
            "rings": [ring((0, 500), (1000, 500), (1000, 530))],
        },
        {"osm_id": 21, "area": "yes", "rings": [ring((0, 500), (1000, 500), (0, 530))]},
    ]
    covered_area = (
        cover.compute_outdoor_cover(zone, make_df(spark, POLYGONS, shapes))
        .first()
        .covered_area
    )
    assert covered_area == pytest.approx(10 * 1000 + 0.75 * 30 * 1000)


def test_cover_includes_thin_strips_in_any_orientation(spark):
    shapes = [block(1, (0, 0, 4096, 4096)), block(2, (5000, 0, 9096, 4096))]
    for n in range(100):
        offset = 10 + 30 * n
        shapes.append(block(100 + n, (0, offset, 4096, offset + 0.4), landuse="grass"))
        shapes.append(
            block(200 + n, (5000 + offset, 0, 5000.4 + offset, 4096), landuse="grass")
        )
    rising = ring((20_000, 0), (20_001, 0), (30_001, 10_000), (30_000, 10_000))
    falling = ring((27_000, 0), (27_002, 0), (20_002, 7_000), (20_000, 7_000))
    shapes += [
        {"osm_id": 3, "rings": [rising]},
        {"osm_id": 4, "area": "yes", "rings": [falling]},
    ]
    zones_df = make_df(
        spark, ZONES, [{"zone_id": n, "osm_id": n, "is_big": False} for n in (1, 2, 3)]
    )
    cover_df = cover.compute_outdoor_cover(zones_df, make_df(spark, POLYGONS, shapes))
    assert_same_rows(cover_df, [(1, 163_840.0), (2, 163_840.0), (3, 1.0)])


@pytest.mark.parametrize("data", ["shared", "odd"])
def test_cover_matches_exact_overlay_within_tolerance(spark, town, data):
    data_dir = town if data == "odd" else get_dataset_path("sf0.01")
    estimates = dict(collect_sorted_rows(maps.outdoor_cover(spark, data_dir)))
    exact = collect_sorted_rows(run_sql(data_dir, maps_sql.EXACT_OUTDOOR_COVER_SQL))
    assert len(estimates) == len(exact)
    for zone_id, covered_area, zone_area in exact:
        assert estimates[zone_id] == pytest.approx(
            covered_area, abs=1e-6 * zone_area if covered_area else 0
        )


def distance_to_segment(point, start, end):
    chord, offset = end - start, point - start
    fraction = min(max((offset / chord).real, 0), 1) if chord else 0
    return abs(offset - fraction * chord)


def count_douglas_peucker_vertices(path):
    """Count the interior vertices that standard Douglas-Peucker keeps at a 25 m tolerance."""
    distances = [distance_to_segment(point, path[0], path[-1]) for point in path]
    split = distances.index(max(distances))
    if distances[split] <= 25:
        return 0
    return (
        1
        + count_douglas_peucker_vertices(path[: split + 1])
        + count_douglas_peucker_vertices(path[split:])
    )


@pytest.mark.parametrize("data", ["shared", "odd"])
def test_simplified_outlines_stay_within_tolerance_and_vertex_budget(spark, town, data):
    data_dir = town if data == "odd" else get_dataset_path("sf0.01")
    shapes_sql = (
        "SELECT osm_id, part_no, rings FROM polygons SEMI JOIN zones USING (osm_id)"
    )
    originals = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(data_dir, shapes_sql))
        if row[2]
    }
    simplified = collect_sorted_rows(maps.simplify_zone_outlines(spark, data_dir))
    assert len(simplified) == len(originals)
    vertex_budget = 0
    for osm_id, part_no, original_count, simplified_count, rings in simplified:
        assert (original_count, simplified_count) == (
            sum(map(len, originals[osm_id, part_no])),
            sum(map(len, rings)),
        )
        for ring_pair in zip(originals[osm_id, part_no], rings, strict=True):
            original_ring, simplified_ring = (
                [complex(v["x"], v["y"]) for v in vertices] for vertices in ring_pair
            )
            assert (
                len(simplified_ring) >= 4
                and simplified_ring[0] == original_ring[0] == simplified_ring[-1]
            )
            indices = [0]
            for vertex in simplified_ring[1:-1]:
                indices.append(original_ring.index(vertex, indices[-1] + 1))
            for start, end in zip(indices, [*indices[1:], len(original_ring) - 1]):
                assert all(
                    distance_to_segment(v, original_ring[start], original_ring[end])
                    <= 25
                    for v in original_ring[start:end]
                )
            vertex_budget += max(4, 2 + count_douglas_peucker_vertices(original_ring))
    assert sum(row[3] for row in simplified) <= math.ceil(1.02 * vertex_budget)
