"""A batch of map edits must look up the points that it replaces only once."""

from functools import partial

from dwellmap.operators import map_edits
from dwellmap.sources.tables import MAP_CHANGES, POINTS, POLYGONS
from dwellmap.streaming import feeds
from dwellmap.streaming.replay import Feed, replay
from tests.support import assert_same_rows, at, block, make_df


def test_building_counts_do_not_rescan_points_table_for_changed_points(
    spark, monkeypatch
):
    scanned_files = []
    original_poi_count_changes = map_edits.poi_count_changes

    def spy_poi_count_changes(polygons, points_before, *args):
        scanned_files.extend(points_before.inputFiles())
        return original_poi_count_changes(polygons, points_before, *args)

    monkeypatch.setattr(map_edits, "poi_count_changes", spy_poi_count_changes)
    job = partial(
        feeds.keep_building_counts,
        polygons=make_df(spark, POLYGONS, [block(1, (0, 0, 9, 9), building="yes")]),
        points=make_df(spark, POINTS, [(n, 1.0, 1.0, "cafe") for n in (7, 8)]),
    )
    changes = make_df(spark, MAP_CHANGES, [(1, 7, "point", "delete", at(0))])
    store = replay(spark, job, Feed(MAP_CHANGES, changes, "change_id"), deliveries=1)
    assert_same_rows(store.read(feeds.BUILDING_COUNTS), [(1, 0, "yes", 1)])
    assert scanned_files and not any("/points/" in path for path in scanned_files)
