"""Tests for upload and map edit ingestion. All payloads, including corrupt ones, are synthetic."""

from datetime import datetime
from decimal import Decimal

from dwellmap.operators import map_edits, uploads
from dwellmap.plans import map_updates, report_history
from dwellmap.sources.parquet import load, load_tables
from dwellmap.sources.tables import (
    MAP_CHANGES,
    POINTS,
    POLYGONS,
    REPORT_UPLOADS,
    REPORTS,
    ZONES,
)
from tests.support import assert_same_rows, at, block, make_df, collect_sorted_rows

NOON_TS_JSON = '"ts":"2022-04-04T12:00:00Z"'
SQUARE = "[[0,0],[4,0],[4,4],[0,4],[0,0]]"


def test_valid_bodies_are_parsed(spark):
    expected_by_body = {
        f"{{{NOON_TS_JSON}}}": (datetime(2022, 4, 4, 12), None, None),
        f'{{{NOON_TS_JSON},"lon":null,"lat":-90,"x":1,"x":2}}': (
            datetime(2022, 4, 4, 12),
            None,
            Decimal(-90),
        ),
        ' {"lat" : 1e1,\n"lon":1.23456785, "ts":"2020-02-29T23:45:00-00:30"} ': (
            datetime(2020, 3, 1, 0, 15),
            Decimal("1.2345679"),
            Decimal(10),
        ),
        '{"debug":{"ts":0},"ts":"2022-03-13T08:00:00+05:30"}': (
            datetime(2022, 3, 13, 2, 30),
            None,
            None,
        ),
    }
    validated_df = uploads.validate_uploads(
        make_df(spark, "body string", [(body,) for body in expected_by_body])
    )
    assert_same_rows(
        validated_df,
        [(body, *parsed, None) for body, parsed in expected_by_body.items()],
    )


def test_invalid_bodies_get_a_rejection_reason(spark):
    invalid_timestamps = [
        "2022-02-29T12:00:00Z",
        "2022-04-04T24:00:00Z",
        "2022-04-04T12:00:60Z",
        "2022-04-04T12:00:00",
    ]
    invalid_timestamps += [
        "2022-04-04T12:00:00.5Z",
        "2022-04-04T12:00:00+0530",
        r"2022-04-04T12:00:00Z\n",
        "",
    ]
    invalid_bodies = {
        "body": [
            None,
            "",
            "null",
            f"[{{{NOON_TS_JSON}}}]",
            f"{{{NOON_TS_JSON}",
            f"{{{NOON_TS_JSON}}} x",
            f"{{{NOON_TS_JSON}}},{{}}",
        ],
        "ts": [
            "{}",
            '{"ts":1649202080}',
            '{"TS":"2022-04-04T12:00:00Z"}',
            *(f'{{"ts":"{t}"}}' for t in invalid_timestamps),
        ],
        "lon": [
            f'{{{NOON_TS_JSON},"lon":{value}}}'
            for value in ('"1"', "180.00000001", "true", "[1]", "1e999")
        ],
        "lat": [f'{{{NOON_TS_JSON},"lat":-90.5}}'],
    }
    invalid_bodies["body"] += [
        f'{{{NOON_TS_JSON},"lon":NaN}}',
        f"{{{NOON_TS_JSON}}}".replace('"', "'"),
    ]
    expected = [
        (body, field) for field, bodies in invalid_bodies.items() for body in bodies
    ]
    validated_df = uploads.validate_uploads(make_df(spark, "body string", expected))
    assert_same_rows(validated_df.selectExpr("body", "split(reason, ' ')[0]"), expected)


def test_unparseable_coordinate_does_not_overwrite_valid_report(spark, store):
    values = ["1", "[NaN]", '{"a":1,"a":2}', "[oops]"]
    rows = [
        (7, 1, 1, at(n), f'{{{NOON_TS_JSON},"lon":{value}}}')
        for n, value in enumerate(values)
    ]
    report_history.ingest_uploads(store, make_df(spark, REPORT_UPLOADS, rows))
    assert_same_rows(store.read(REPORTS).select("id", "longitude"), [(7, Decimal(1))])
    assert (
        store.read(report_history.REJECTED_UPLOADS).filter("reason != ''").count() == 3
    )


def test_only_well_formed_geojson_is_valid(spark):
    cases = {
        ("polygon", "Polygon", f"[{SQUARE}]"): True,
        ("polygon", "MultiPolygon", f"[[{SQUARE}],[{SQUARE}]]"): True,
        ("polygon", "MultiPolygon", f"[[{SQUARE}],[]]"): False,
        ("polygon", "MultiPolygon", f"[[{SQUARE}],null]"): False,
        ("polygon", "MultiPolygon", f"[{SQUARE}]"): False,
        ("polygon", "polygon", f"[{SQUARE}]"): False,
        ("polygon", "Polygon", f"[{SQUARE},[]]"): False,
        ("polygon", "Polygon", "[[[0,0],[4,0],[0,0]]]"): False,
        ("polygon", "Polygon", "[[[0,0],[4,0],[4,4],[0,4]]]"): False,
        ("polygon", "Polygon", '[[[0,0],[4,"0"],[4,4],[0,0]]]'): False,
        ("polygon", "Polygon", "[[[0,0],[4,null],[4,4],[0,0]]]"): False,
        ("polygon", "Point", "[1,2]"): False,
        ("point", "Point", "[1,2e3]"): True,
        ("point", "Point", "[1,2,3]"): False,
        ("point", "Point", '"[1,2]"'): False,
    }
    changes = [
        {
            "change_id": n,
            "layer": layer,
            "verb": "upsert",
            "geojson": f'{{"type":"{geometry_type}","coordinates":{coordinates}}}',
        }
        for n, (layer, geometry_type, coordinates) in enumerate(cases)
    ]
    validated_df = map_edits.validate_changes(make_df(spark, MAP_CHANGES, changes))
    assert_same_rows(
        validated_df.selectExpr("change_id", "reason IS NULL"),
        enumerate(cases.values()),
    )


def test_ingest_uploads_is_idempotent(spark, town, store):
    report_history.archive_reports(store, load(spark, town, REPORTS))
    snapshots = []
    for _ in range(2):
        report_history.ingest_uploads(store, load(spark, town, REPORT_UPLOADS))
        snapshots.append(
            [
                collect_sorted_rows(store.read(table))
                for table in (REPORTS, report_history.REJECTED_UPLOADS)
            ]
        )
    assert snapshots[0] == snapshots[1] and all(snapshots[0])


def test_apply_changes_is_idempotent(spark, town, store):
    map_updates.save_map(store, *load_tables(spark, town, POLYGONS, POINTS))
    snapshots = []
    for _ in range(2):
        map_updates.apply_changes(store, load(spark, town, MAP_CHANGES))
        tables = (POLYGONS, POINTS, map_updates.REJECTED_CHANGES)
        snapshots.append([collect_sorted_rows(store.read(table)) for table in tables])
    assert snapshots[0] == snapshots[1] and all(snapshots[0])


def test_edits_affect_source_destination_and_directly_edited_zones(spark):
    shapes = [block(n, (1000 * n - 10, -10, 1000 * n + 500, 500)) for n in range(4)]
    zones_df = make_df(
        spark, ZONES, [{"zone_id": n, "osm_id": n, "is_big": False} for n in range(4)]
    )
    polygons_df = make_df(
        spark, POLYGONS, [*shapes, block(9, (1000, 0, 1004, 4), building="yes")]
    )
    moved_house = f'{{"type":"Polygon","coordinates":[{SQUARE}]}}', '{"building":"yes"}'
    changes = [
        (1, 9, "polygon", "upsert", None, *moved_house),
        (2, 2, "polygon", "delete"),
    ]
    edits_df = map_edits.validate_changes(make_df(spark, MAP_CHANGES, changes))
    affected_df = map_edits.find_affected_zones(
        zones_df, polygons_df, make_df(spark, POINTS, []), edits_df
    )
    assert_same_rows(affected_df.select("zone_id"), [(0,), (1,), (2,)])
