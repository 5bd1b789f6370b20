"""The full job must avoid unnecessary shuffles of map data and reports."""

from dwellmap.operators import scores
from dwellmap.operators.zones import find_features_within_zones
from dwellmap.sources.tables import POLYGONS, ZONES
from tests.metering import measure_step
from tests.support import at, block, make_df, collect_sorted_rows

HOUSES = [
    block(
        100 + n, (128 * (n % 20) + 5, n + 1, 128 * (n % 20) + 15, n + 9), building="yes"
    )
    for n in range(2000)
]
# A district-sized zone, and a zone small enough for the finest grid level.
ZONE_POLYGONS = [block(1, (0, 0, 3000, 3000)), block(2, (0, 0, 20, 20))]
STORED_ZONES = [{"zone_id": n, "osm_id": n, "is_big": False} for n in (1, 2)]


def test_zone_join_shuffles_at_most_seven_rows_per_feature(spark):
    zones = make_df(spark, ZONES, STORED_ZONES)
    zone_polygons = make_df(spark, POLYGONS, ZONE_POLYGONS)
    features = find_features_within_zones(
        zones, zone_polygons, make_df(spark, POLYGONS, HOUSES)
    )
    metrics = measure_step(
        spark, lambda: collect_sorted_rows(features.select("zone_osm_id", "osm_id"))
    )
    assert sorted(metrics.result) == [
        *((1, house["osm_id"]) for house in HOUSES),
        (2, 100),
    ]
    assert metrics.rows_shuffled < 7.5 * len(HOUSES)
