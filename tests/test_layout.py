"""Lookups in sorted tables must return every matching row while scanning few others."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dwellmap.plans import report_history
from dwellmap.sources import layout
from dwellmap.sources.layout import FOLDER_BYTES_SETTING
from dwellmap.sources.saved_map import MapStore
from dwellmap.sources.tables import POINTS, POLYGONS, REPORT_UPLOADS, REPORTS, Table
from tests.metering import MeteredStore
from tests.support import (
    assert_same_rows,
    at,
    block,
    make_df,
    collect_sorted_rows,
    settings,
    force_small_files,
)

NOTES = Table("notes", "key bigint, note bigint", key=("key",), sorted_by="key")
BOX_DDL = "box struct<min_x: double, min_y: double, max_x: double, max_y: double>"


def make_notes_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("id AS key", "xxhash64(id) AS note")


def test_key_lookup_scans_small_fraction_of_large_table(spark, store):
    store.overwrite(NOTES, make_notes_df(spark, 0, 10**6).repartition(7, "note"))
    recent_df = make_notes_df(spark, 10**6 - 990, 10**6)
    late_keys_df = spark.range(1, 10**6, 10**5)
    metered_store = MeteredStore(store)
    assert (
        metered_store.lookup(NOTES, recent_df.select("key").union(late_keys_df)).count()
        == 1000
    )
    assert metered_store.share_read() < 0.1


def test_compaction_splits_growing_folders_and_rewrites_only_affected_ones(
    spark, store
):
    with settings(spark, {FOLDER_BYTES_SETTING: 50_000}):
        store.overwrite(NOTES, make_notes_df(spark, 0, 100_000))
        before = set(store.folders(NOTES))
        updates_df = make_notes_df(spark, 99_900, 120_000)
        store.merge(NOTES, updates_df, updates_df.select("key"))
        store.fold(NOTES)
    after = set(store.folders(NOTES))
    assert len(before) > 15 and len(before - after) == 1 and len(after - before) > 3
    assert store.read(NOTES).exceptAll(make_notes_df(spark, 0, 120_000)).isEmpty()
    assert store.read(NOTES).count() == 120_000


def test_lookups_and_merges_match_reference_dict_for_arbitrary_keys(
    spark, store, monkeypatch
):
    monkeypatch.setattr(layout, "_MOST_GROUPS", 100)
    rng = random.Random(1)
    edge_cases = [None, -(2**63), 2**63 - 1, 0]
    keys = [
        rng.randrange(-(2**bits), 2**bits) for bits in (6, 30, 62) for _ in range(9000)
    ]
    expected = {key: 0 for key in keys[::2] + edge_cases}
    with force_small_files(spark):
        store.overwrite(NOTES, make_df(spark, NOTES, expected.items()))
        for batch_id, size in enumerate([3, 60, 2000], 1):
            upserts = dict.fromkeys(
                rng.sample(keys, size) + rng.sample(edge_cases, 2), batch_id
            )
            deletes = set(rng.sample(keys, size) + rng.sample(edge_cases, 1))
            store.merge(
                NOTES,
                make_df(spark, NOTES, upserts.items()),
                make_df(spark, NOTES, zip(deletes)),
            )
            expected = {
                key: note for key, note in expected.items() if key not in deletes
            } | upserts
            if batch_id > 1:
                store.fold(NOTES)
            lookup_keys = {*rng.sample(keys, size), *edge_cases, *deletes, *upserts}
            result_df = store.lookup(
                NOTES, make_df(spark, "key bigint", zip(lookup_keys))
            )
            assert_same_rows(
                result_df,
                [(key, expected[key]) for key in lookup_keys & expected.keys()],
            )
    assert len(store.partitions(NOTES)) > 2
    assert_same_rows(store.read(NOTES), expected.items())
    assert store.lookup(NOTES, make_df(spark, "key bigint", [])).isEmpty()


def test_spatial_lookup_finds_all_intersecting_boxes_of_any_size(spark, store):
    rng = random.Random(2)

    def random_box() -> tuple[float, ...]:
        spread = rng.choice([256, 4096, 9e4, 2e7])
        x, y = (spread * rng.randint(-3, 3) + rng.choice([0, -0.5]) for _ in "xy")
        width, height = (rng.choice([0.5, 256, 256.5, 4096, 7e4, 3e6]) for _ in "xy")
        return x, y, x + width, y + height

    def intersects(a, b) -> bool:
        return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]

    shapes = [random_box() for _ in range(3000)]
    map_store = MapStore(store)
    polygons = [block(n, box) for n, box in enumerate(shapes)] + [
        {"osm_id": -1, "part_no": 0}
    ]
    points = [(n, float(x), float(y)) for n, (x, y, *_) in enumerate(shapes)] + [
        (-1, 5.0, None)
    ]
    with force_small_files(spark):
        map_store.save(
            make_df(spark, POLYGONS, polygons), make_df(spark, POINTS, points)
        )
    for count in (0, 1, 1, 1, 2, 40):
        query_boxes = [random_box() for _ in range(count)]
        boxes_df = make_df(
            spark, BOX_DDL, [(tuple(map(float, box)),) for box in query_boxes]
        )
        for layer, max_corner in ((POLYGONS, slice(2, 4)), (POINTS, slice(2))):
            bounds = (box[:2] + box[max_corner] for box in shapes)
            expected = {
                (n,)
                for n, bbox in enumerate(bounds)
                if any(intersects(bbox, b) for b in query_boxes)
            }
            actual = set(
                collect_sorted_rows(
                    map_store.near(layer, boxes_df, "box").select("osm_id")
                )
            )
            assert actual >= expected and (count > 2 or actual == expected)
    ids_df = make_df(spark, "osm_id bigint", [(-1,), (7,), (-9,)])
    for layer in (POLYGONS, POINTS):
        assert_same_rows(
            map_store.features(layer, ids_df).select("osm_id"), [(-1,), (7,)]
        )


def test_moved_feature_is_found_only_at_its_new_location(spark, store, monkeypatch):
    monkeypatch.setattr("dwellmap.sources.store._MOST_FOLDERS", 1)
    map_store = MapStore(store)
    query_box_df = make_df(spark, BOX_DDL, [((0.0, 0.0, 9.0, 9.0),)])
    houses_df = make_df(spark, POLYGONS, [block(n, (0, 0, 5, 5)) for n in (1, 2)])
    map_store.save(houses_df, make_df(spark, POINTS, []))
    for west, expected in ((10**6, [(2,)]), (1, [(1,), (2,)]), (-(10**6), [(2,)])):
        moved_df = make_df(spark, POLYGONS, [block(1, (west, 0, west + 5, 5))])
        assert map_store.replace(POLYGONS, moved_df, moved_df).count() == 1
        assert_same_rows(
            map_store.near(POLYGONS, query_box_df, "box").select("osm_id"), expected
        )
        assert_same_rows(
            store.read(POLYGONS), moved_df.union(houses_df.filter("osm_id = 2"))
        )


def test_user_lookup_skips_row_groups_for_days_without_that_user(spark, store):
    # Each day has every thirtieth user, so min/max statistics on user_id cannot prune it.
    reports = [
        {"id": 4 * user + n, "user_id": user, "ts": at(1440 * (user % 30) + n)}
        for user in range(3000)
        for n in range(4)
    ]
    store.overwrite(REPORTS, make_df(spark, REPORTS, reports))
    user_column = (
        pq.read_metadata(next(Path(store.root).rglob("*.parquet")))
        .row_group(0)
        .column(3)
    )
    assert (
        user_column.statistics.min < 1500 < user_column.statistics.max
        and not user_column.has_dictionary_page
    )
    metered_store = MeteredStore(store)
    assert (
        metered_store.lookup(
            REPORTS, make_df(spark, "user_id bigint", [(1500,)])
        ).count()
        == 4
    )
    assert metered_store.share_read() == pytest.approx(1 / 30)


def test_corrections_upsert_report_by_id_across_users_and_days(spark, store):
    history_df = make_df(spark, REPORTS, [{"id": 1}, {"id": 2, "ts": at(0)}])
    report_history.archive_reports(store, history_df)
    for user, day in ((5, 8), (None, 9), (5, 8)):
        upload = (1, user, 3, at(0), f'{{"ts":"2022-03-0{day}T08:00:00Z"}}')
        report_history.ingest_uploads(store, make_df(spark, REPORT_UPLOADS, [upload]))
        stored_df = store.read(REPORTS).select("id", "user_id", F.day("ts"))
        assert_same_rows(stored_df, [(1, user, day), (2, None, 7)])
