"""Work must not grow quadratically with polygon size, history length or point density."""

import cmath
import math
import random
from decimal import Decimal
from itertools import pairwise

import pytest

from dwellmap.operators import contacts, cover, factors, overlay, places
from dwellmap.primitives import spatial
from dwellmap.rules import ContactRules
from dwellmap.sources.tables import POLYGONS, REPORTS, RINGS_TYPE, ZONE_FACTORS, ZONES
from tests.support import (
    assert_same_rows,
    at,
    block,
    circle,
    make_df,
    rectangle,
    collect_sorted_rows,
)


def test_containment_join_compares_each_arc_with_few_edges(spark, monkeypatch):
    border = circle(8000, 5000)
    bulging = circle(8000, 4999.5)
    bulging[4321] = circle(8000, 5000.5)[4321]
    lake = rectangle(-9, -9, 9, 9)
    large_lake = circle(100, 50)
    inner = {
        "close": [circle(8000, 4999.5)],
        "sharing": [border[1:3500] + border[1:2]],
        "bulging": [bulging],
        "around the lake": [circle(8000, 4999.5), large_lake],
    }
    outer = {"plain": [border], "with lake": [border, lake]}

    patch_dfs, original_patches = [], spatial._patches

    def spy_patches(*args, **kwargs):
        patch_dfs.append(original_patches(*args, **kwargs))
        return patch_dfs[-1]

    monkeypatch.setattr(spatial, "_patches", spy_patches)
    pairs_df = spatial.join_polygons_within(
        make_df(spark, f"inner string, rings {RINGS_TYPE}", inner.items()),
        make_df(spark, f"outer string, rings {RINGS_TYPE}", outer.items()),
    )
    within_both = [
        (name, other) for name in ("sharing", "around the lake") for other in outer
    ]
    assert_same_rows(pairs_df, [("close", "plain"), *within_both])
    sizes_df = patch_dfs[0].selectExpr("size(_patch.edges) AS edges")
    total_edges, max_edges_per_row = sizes_df.selectExpr(
        "sum(edges)", "max(edges)"
    ).first()
    assert total_edges < 1.5 * 8000 * len(inner) * len(outer)
    # The bound also holds for the 10 km chord that closes the "sharing" polygon.
    assert max_edges_per_row < 100


@pytest.mark.parametrize("slant", [0, 0.6])
def test_cover_edge_pairs_scale_about_linearly_with_polygon_count(
    spark, monkeypatch, slant
):
    def rotate(vertices: list[dict]) -> list[dict]:
        points = (complex(v["x"], v["y"]) * cmath.rect(1, slant) for v in vertices)
        return [{"x": point.real, "y": point.imag} for point in points]

    rng, shapes, expected = random.Random(3), [], []
    for zone, num_strips in enumerate([500, 1000, 2000]):
        west, width = 50_000 * zone, 8000 / num_strips
        y_ranges = [
            (rng.uniform(1, 900), rng.uniform(7000, 7999)) for _ in range(num_strips)
        ]
        x_mins = (west + n * width for n in range(num_strips))
        strips = [
            (x, south, x + width / 2, north)
            for x, (south, north) in zip(x_mins, y_ranges)
        ]
        shapes += [
            {
                "osm_id": zone,
                "rings": [rotate(rectangle(west - 1, 0, west + 8000, 8000))],
            }
        ]
        shapes += [
            {"osm_id": 9, "area": "yes", "rings": [rotate(rectangle(*s))]}
            for s in strips
        ]
        expected.append(
            (zone, sum(north - south for south, north in y_ranges) * width / 2)
        )

    pair_counts, original_slabs = [], cover._slabs

    def spy_slabs(edges_df):
        tile_keys_df = edges_df.select(*cover._TILE_KEY).union(
            original_slabs(edges_df).select(*cover._TILE_KEY)
        )
        pair_counts.extend(
            collect_sorted_rows(
                edges_df.join(tile_keys_df, cover._TILE_KEY)
                .groupBy("zone_osm_id")
                .count()
            )
        )
        return original_slabs(edges_df)

    monkeypatch.setattr(cover, "_slabs", spy_slabs)
    zones_df = make_df(
        spark, ZONES, [{"zone_id": n, "osm_id": n, "is_big": False} for n in range(3)]
    )
    assert_same_rows(
        cover.compute_outdoor_cover(zones_df, make_df(spark, POLYGONS, shapes)),
        expected,
    )
    (_, small_count), _, (_, large_count) = pair_counts
    assert large_count < 2.2**2 * small_count and large_count < 500 * 2000


@pytest.mark.parametrize("slant, bridges", [(45, 0), (33.75, 0), (45, 1)])
def test_dense_cells_avoid_pairwise_point_comparison(
    spark, monkeypatch, slant, bridges
):
    # Two diagonal streets 25.05 m apart, whose bounding boxes are much closer than that.
    streets = [(n / 150 - 10, across) for n in range(3000) for across in (0, 25.05)]
    cos = math.cos(math.radians(slant))
    sin = math.sin(math.radians(slant))
    points = [
        (8.5 + along * cos + across * sin, 8.5 - along * sin + across * cos)
        for along, across in streets + [(0.6, 0.07)] * bridges
    ]
    rows = [
        (n, 1, at(0), *(math.degrees(v / 6378137) for v in xy))
        for n, xy in enumerate(points)
    ]
    ddl = (
        "id bigint, user_id bigint, ts timestamp_ntz, longitude double, latitude double"
    )

    pair_counts, original_judged = [], places._judged

    def spy_judged(pairs_df, radius):
        pair_counts.append(pairs_df.count())
        return original_judged(pairs_df, radius)

    monkeypatch.setattr(places, "_judged", spy_judged)
    assert places.find_frequent_places(make_df(spark, ddl, rows)).count() == 2 - bridges
    assert len(pair_counts) > 1 and sum(pair_counts) < 10 * len(points)


def test_large_polygon_overlap_yields_few_pairs_per_edge(spark):
    parks = [
        {
            "osm_id": n,
            "part_no": 0,
            "leisure": "park",
            "rings": [circle(8000, 1000, x=1000 * n)],
        }
        for n in (0, 1)
    ]
    polygons_df = make_df(spark, POLYGONS, parks)
    expected_area = 1000**2 * (2 * math.pi / 3 - math.sqrt(3) / 2)
    assert overlay.find_overlapping_outdoor_pairs(
        polygons_df
    ).first().shared_area == pytest.approx(expected_area)
    shapes_df = spatial.with_bounds(polygons_df, "box").withColumn(
        "shape", spatial.shape_key()
    )
    assert (
        overlay._join_edges_by_strip(overlay._neighbours(shapes_df)).count() < 10 * 8000
    )


def test_bulletin_range_join_uses_day_as_join_key(spark):
    days = [at(1440 * day) for day in range(366)]
    reports_df = make_df(
        spark, REPORTS, [{"id": n, "zone_id": 1, "ts": ts} for n, ts in enumerate(days)]
    )
    bulletins_df = make_df(
        spark, ZONE_FACTORS, [(1, *span, "rain", 2.0) for span in pairwise(days)]
    )
    assert factors.get_max_factors_by_cause(reports_df, bulletins_df).count() == 365
    daily_df = factors._split_bulletins_by_day(
        bulletins_df, factors._with_hour(reports_df)
    )
    plan = daily_df._jdf.queryExecution().executedPlan().toString()
    join_line = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "day" in join_line.partition("Inner")[0] and daily_df.count() == 2 * 365


def test_dense_reports_yield_few_candidate_pairs_per_encounter(spark):
    rng = random.Random(1)

    def random_coordinate() -> Decimal:
        return Decimal(rng.randrange(1, 9000)) / 10**7

    rows = [
        (n, random_coordinate(), random_coordinate(), n, 1, at(rng.uniform(0, 75)))
        for n in range(3000)
    ]
    reports_df = make_df(spark, REPORTS, rows)
    candidate_count = contacts._find_candidate_pairs(reports_df, ContactRules()).count()
    assert candidate_count < 5 * contacts.encounters(reports_df).count()
