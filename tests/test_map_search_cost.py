"""A spatial lookup in the map store must not recompute its query bounding boxes."""

from dwellmap.primitives import spatial
from dwellmap.primitives.scratch import materialize
from dwellmap.sources import layout
from dwellmap.sources.saved_map import MapStore
from dwellmap.sources.tables import POINTS, POLYGONS
from tests.metering import measure_step
from tests.support import block, make_df


def test_scattered_query_boxes_are_computed_once(spark, store, monkeypatch):
    monkeypatch.setattr(layout, "_MOST_GROUPS", 4)
    houses = [block(n, (99 * n, 0, 99 * n + 9, 9)) for n in range(3000)]
    polygons_df = materialize(make_df(spark, POLYGONS, houses))
    boxes_df = spatial.with_bounds(polygons_df.filter("osm_id % 100 = 0"), "box")
    metrics = measure_step(spark, lambda: MapStore(store).near(POINTS, boxes_df, "box"))
    assert metrics.rows_read < 1.5 * len(houses)
