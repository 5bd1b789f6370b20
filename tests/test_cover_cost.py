"""Computing outdoor cover must shuffle edges only once for tiles that need no more splitting."""

import math

from dwellmap.operators import cover
from dwellmap.sources.tables import POLYGONS, ZONES
from tests.metering import measure_step
from tests.support import assert_same_rows, block, circle, make_df


def test_small_tile_edges_are_shuffled_once(spark):
    zone_ids, num_vertices = range(1, 21), 60
    zone_polygons = [block(n, (1024 * n, 0, 1024 * n + 100, 100)) for n in zone_ids]
    park_rings = ([circle(num_vertices, 40, 1024 * n + 50, 50)] for n in zone_ids)
    parks = [{"osm_id": 0, "leisure": "park", "rings": rings} for rings in park_rings]
    zones = make_df(
        spark, ZONES, [{"zone_id": n, "osm_id": n, "is_big": False} for n in zone_ids]
    )
    polygons = make_df(spark, POLYGONS, zone_polygons + parks)
    metrics = measure_step(
        spark, lambda: cover.compute_outdoor_cover(zones, polygons).toArrow()
    )
    expected_area = num_vertices / 2 * 40**2 * math.sin(2 * math.pi / num_vertices)
    assert_same_rows(metrics.result, [(n, expected_area) for n in zone_ids])
    assert metrics.rows_shuffled < 3 * num_vertices * len(zone_ids)
