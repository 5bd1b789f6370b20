"""Tests for published outputs: map tiles and differentially private counts."""

import math
from collections import Counter
from datetime import date
from itertools import product

import pytest

from dwellmap.plans import private_release, score_tiles
from dwellmap.plans.private_release import PRIVATE_PRESENCE, RELEASE_PARAMETERS
from dwellmap.queries import jobs
from dwellmap.queries.privacy import publish_private_presence
from dwellmap.sources.parquet import load_tables
from dwellmap.sources.tables import REPORTS, ZONES
from tests.metering import MeteredStore
from tests.support import (
    assert_same_rows,
    circle,
    get_dataset_path,
    rectangle,
    collect_sorted_rows,
    run_sql,
    force_small_files,
    write_input_tables,
)

HALF_WORLD = math.pi * 6378137
TRUE_PRESENCE_SQL = """
WITH shares AS (
    SELECT zone_id, ts::DATE AS day, 1 / count(*) OVER (PARTITION BY user_id, ts::DATE) AS share
    FROM reports SEMI JOIN zones USING (zone_id) WHERE user_id IS NOT NULL)
SELECT zone_id, day::DATE, coalesce(sum(share), 0)
FROM zones
CROSS JOIN generate_series(DATE '2022-03-07', DATE '2022-04-03', INTERVAL 1 DAY) dates(day)
LEFT JOIN shares USING (zone_id, day) GROUP BY ALL
"""


def compute_tile_areas(
    zoom: int, west: float, south: float, east: float, north: float
) -> Counter:
    size = 2 * HALF_WORLD / 2**zoom

    def get_axis_overlaps(low: float, high: float) -> list[tuple[int, float]]:
        indices = range(
            int((low + HALF_WORLD) / size), int((high + HALF_WORLD) / size) + 1
        )
        tile_bounds = (
            (n, n * size - HALF_WORLD, (n + 1) * size - HALF_WORLD) for n in indices
        )
        return [(n, min(high, end) - max(low, start)) for n, start, end in tile_bounds]

    tiles = product(get_axis_overlaps(west, east), get_axis_overlaps(-north, -south))
    return Counter({(zoom, x, y): width * height for (x, width), (y, height) in tiles})


def test_concave_zone_with_hole_is_clipped_to_tiles(spark, tmp_path, store):
    boxes = (-3000, -2000, 4000, 5000), (100, 0, 300, 5000), (1000, 700, 3000, 2900)
    outer, notch, hole = (rectangle(*box) for box in boxes)
    shell = outer[:3] + notch[2::-1] + notch[3:4] + outer[3:]
    polygons = [
        {"osm_id": 1, "part_no": 4, "rings": [shell[::-1], hole]},
        {"osm_id": 1, "part_no": 5, "rings": [rectangle(9000, 9000, 9001, 9001)]},
        {"osm_id": 2, "part_no": 0, "rings": [circle(700, 20_000, x=-16e6, y=7e6)]},
    ]
    zones = [
        {"zone_id": n, "osm_id": osm_id, "name": "Notch"}
        for n, osm_id in enumerate([1, 1, 2])
    ]
    log = [{"log_id": 1, "zone_id": 1, "score": 12.0, "score_date": date(2022, 3, 7)}]
    input_dir = write_input_tables(
        tmp_path / "input", zones=zones, polygons=polygons, score_log=log
    )
    with force_small_files(spark):
        tiles = jobs.publish_score_tiles(spark, input_dir, [12, 14, 16], store.root)

    expected = []
    for zoom, (zone_id, score) in product([12, 14, 16], [(0, None), (1, 10.0)]):
        outer, notch, hole = (compute_tile_areas(zoom, *box) for box in boxes)
        areas = (outer - notch - hole).items()
        expected += [
            (*tile, zone_id, 4, score, area) for tile, area in areas if area > 1
        ]
    assert_same_rows(tiles.filter("zone_id < 2"), expected)
    circle_areas = [
        total
        for _, total in collect_sorted_rows(
            tiles.filter("zone_id = 2").groupBy("zoom").sum("area")
        )
    ]
    assert circle_areas == pytest.approx(
        [350 * 20_000**2 * math.sin(math.pi / 350)] * 3, abs=5
    )

    metered_store = MeteredStore(store)
    single_tile = score_tiles.read_tile(metered_store, 16, 2**15, 2**15 - 1)
    assert_same_rows(
        single_tile.select("zone_id", "name"), [(0, "Notch"), (1, "Notch")]
    )
    assert metered_store.share_read() < 0.02


def test_private_release_adds_laplace_noise_to_true_presence(spark, store):
    input_dir = get_dataset_path("sf0.01")
    reports, zones = load_tables(spark, input_dir, REPORTS, ZONES)
    true_rows = collect_sorted_rows(run_sql(input_dir, TRUE_PRESENCE_SQL))
    assert_same_rows(
        private_release.person_days(reports, zones, *jobs.FOUR_WEEK_PERIOD), true_rows
    )

    # These seeds are dummy values for testing only.
    released = collect_sorted_rows(
        publish_private_presence(spark, input_dir, epsilon=0.5, seed="first")
    )
    errors = [
        (noisy[2] - exact[2]) / 2
        for noisy, exact in zip(released, true_rows, strict=True)
    ]
    tolerance = 5 / math.sqrt(len(errors))
    assert sum(errors) / len(errors) == pytest.approx(0, abs=tolerance)
    for threshold in (0.5, 1, 2):
        tail_fraction = sum(abs(error) > threshold for error in errors) / len(errors)
        assert tail_fraction == pytest.approx(math.exp(-threshold), abs=tolerance / 2)

    for seed in ("first", "second"):
        shuffled = reports.repartition(7, "ts")
        private_release.publish_presence(
            store, shuffled, zones, jobs.FOUR_WEEK_PERIOD, seed, 0.5
        )
        assert (collect_sorted_rows(store.read(PRIVATE_PRESENCE)) == released) == (
            seed == "first"
        )
    assert_same_rows(store.read(RELEASE_PARAMETERS), [(*jobs.FOUR_WEEK_PERIOD, 0.5)])
