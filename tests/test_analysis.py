"""End-to-end tests of the job against files and databases."""

import json
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dwellmap.__main__ import main
from dwellmap.operators.estimates import estimate_scores_from_sample
from dwellmap.operators.scores import compute_scores_as_of, build_histogram_from_reports
from dwellmap.plans import maintenance, nightly, restoring, retention, score_map
from dwellmap.plans.map_updates import REJECTED_CHANGES
from dwellmap.plans.report_history import SAMPLED_USERS, archive_reports
from dwellmap.primitives.relational import semi_join_null_safe
from dwellmap.queries.scores import sampled_scores
from dwellmap.sources.parquet import ParquetFolder, load_tables
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    APP_USERS,
    MAP_CHANGES,
    POINTS,
    POLYGONS,
    REPORT_UPLOADS,
    REPORTS,
    SCORE_LOG,
    ZONE_EDGES,
    ZONES,
)
from tests.support import (
    assert_same_rows,
    at,
    block,
    collect_sorted_rows,
    write_input_tables,
)

RUN_DATE = date(2022, 3, 7)
PROVINCE_TABLES = {
    "polygons": [
        block(-1, (0, 0, 1000, 1000), boundary="administrative"),
        block(-2, (0, 0, 500, 500), boundary="postal_code"),
        block(-3, (0, 0, 200, 200), place="county", name="County"),
        block(4, (0, 0, 100, 100), place="neighbourhood"),
        block(-5, (0, 0, 1000, 1000), boundary="administrative"),
        block(6, (600, 600, 700, 700), place="suburb"),
        block(7, (0, 0, 10, 10), building="house"),
        block(8, (20, 0, 30, 10), building="yes"),
        block(9, (0, 20, 10, 40), leisure="park"),
    ],
    "points": [{"osm_id": 1, "x": 25.0, "y": 5.0, "shop": "bakery"}],
    "zones": [
        {"zone_id": 1, "osm_id": -1, "is_big": True, "live_count": 5},
        {"zone_id": 2, "osm_id": 4, "is_big": False, "ratio": 0.1},
    ],
    "zone_edges": [
        {"edge_id": 1, "parent_id": 2, "child_id": 1},
        {"edge_id": 2, "parent_id": 1, "child_id": 3},
    ],
    # Zone 3 is referenced but missing from zones, so no run may assign that ID to a new zone.
    "reports": [
        {"id": n, "user_id": n // 4, "zone_id": 2 + n // 4, "ts": at(n)}
        for n in range(8)
    ],
    "score_log": [{"log_id": 40, "zone_id": 1, "score": 1.0, "score_date": RUN_DATE}],
}
REFRESHED_ZONES = [
    (-1, None, True),
    (-2, None, True),
    (-3, 0.3875, True),
    (4, 0.3875, False),
]
REFRESHED_LINKS = [(-1, -2), (-1, -3), (-1, 4), (-2, -3), (-2, 4), (-3, 4)]
EXPECTED_SCORE_LOG = [(41, 2, 0.78, RUN_DATE)]


@pytest.fixture
def source(spark, tmp_path):
    return ParquetFolder(
        spark, write_input_tables(tmp_path / "input", **PROVINCE_TABLES)
    )


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an in-memory database in Spark's JVM, using the bundled Derby."""
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def assert_refreshed(output):
    zones = output.read(ZONES)
    edges = collect_sorted_rows(output.read(ZONE_EDGES))
    assert_same_rows(zones.select("osm_id", "ratio", "has_children"), REFRESHED_ZONES)
    osm_ids = dict(collect_sorted_rows(zones.select("zone_id", "osm_id")))
    assert sorted(osm_ids) == [1, 2, 4, 5] and (osm_ids[1], osm_ids[2]) == (-1, 4)
    osm_edges = [(osm_ids[parent], osm_ids[child]) for _, parent, child in edges]
    assert sorted(osm_edges) == sorted(REFRESHED_LINKS)
    assert len({edge_id for edge_id, *_ in edges}) == len(edges)


def test_cli_creates_missing_output_tables(spark, source, tmp_path, capsys):
    for name in ("zone_edges", "score_log"):
        (tmp_path / "input" / f"{name}.parquet").unlink()
    main(
        [
            "analyze",
            source.folder,
            str(tmp_path / "out"),
            "--run-date=2022-03-07",
            "--cap=0.5",
        ]
    )
    assert_same_rows(
        Store(spark, tmp_path / "out").read(SCORE_LOG), [(1, 2, 0.5, RUN_DATE)]
    )
    main(["query", "zone_scores", source.folder])
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("logged 1 scores", "0.2|", "stream_zone_scores")
    )


def test_cli_writes_query_tables_to_given_store(spark, source, tmp_path):
    command = [
        "query",
        "export_score_map",
        source.folder,
        "--store",
        str(tmp_path / "map"),
    ]
    main(command)
    assert score_map.read_score_map(Store(spark, tmp_path / "map")).count() == 2
    with pytest.raises(FileExistsError):
        main(command)
    with pytest.raises(SystemExit, match="saves no tables"):
        main(["query", "zone_scores", *command[2:]])


def test_audit_saves_orphan_keys(source, store):
    maintenance.audit_references(source, store)
    orphans = store.read(maintenance.ORPHANS).filter("reference != 'reports.user_id'")
    orphaned_reports = [("reports.zone_id", n, 3) for n in range(4, 8)]
    assert_same_rows(orphans, [*orphaned_reports, ("zone_edges.child_id", 2, 3)])


def test_sampled_scores_match_saved_user_sample(spark, town, store):
    preview = sampled_scores(spark, town, share=0.5, store_path=store.root)
    sampled_users = Store(spark, store.root).read(SAMPLED_USERS)
    reports, zones = load_tables(spark, town, REPORTS, ZONES)
    assert 0 < sampled_users.count() < reports.select("user_id").distinct().count()
    assert_same_rows(
        preview,
        estimate_scores_from_sample(
            semi_join_null_safe(reports, sampled_users), zones, 0.5
        ),
    )


def test_cli_can_roll_back_and_rerun_nightly_job(spark, source, tmp_path):
    root = str(tmp_path / "store")

    def run_cli(*command):
        main(list(map(str, command)))
        return Store(spark, root)

    def run_nightly(deleted_id: int) -> Store:
        upload = 9, 0, 2, at(9), '{"ts":"2022-03-07T08:04:00Z"}'
        folder = write_input_tables(
            tmp_path / f"night-{deleted_id}",
            report_uploads=[dict(zip(REPORT_UPLOADS.columns, upload))],
            map_changes=[
                dict(zip(MAP_CHANGES.columns, (1, deleted_id, "polygon", "delete")))
            ],
        )
        return run_cli("nightly", folder, root, "--run-date=2022-03-08")

    initial_store = run_cli("set-up", source.folder, root, f"--run-date={RUN_DATE}")
    nightly_store = run_nightly(4)
    good_snapshot = restoring.take_snapshot(initial_store)
    bad_snapshot = restoring.take_snapshot(nightly_store)
    for _ in range(2):
        store = run_cli("restore", root, initial_store.version)
        assert all(
            collect_sorted_rows(store.read(table)) == collect_sorted_rows(df)
            for table, df in good_snapshot.items()
        )
    (county_id,) = bad_snapshot[ZONES].filter("osm_id = -3").select("zone_id").first()
    assert_same_rows(
        restoring.diff_snapshots(bad_snapshot, good_snapshot),
        [
            (9, 1, 0, None, None, "reports"),
            (4, 0, 1, None, None, "polygons"),
            (county_id, 1, 1, 0.3875, 0.3875, "zones"),
            (county_id, 0, 1, None, None, "zone_edges"),
            (2, 2, 1, 0.85, 0.78, "score_log"),
        ],
    )
    assert (0.78,) in collect_sorted_rows(
        score_map.read_score_map(store).select("properties.score")
    )
    store = run_nightly(6)
    assert_same_rows(
        store.read(SCORE_LOG, ["2022-03-08"]), [(42, 2, 0.85, date(2022, 3, 8))]
    )
    assert collect_sorted_rows(
        store.read(POLYGONS).filter("osm_id IN (4, 6)").select("osm_id")
    ) == [(4,)]

    next(Path(nightly_store.folders(ZONES)[0]).glob("*.parquet")).unlink()
    current_version = store.version
    for version, error in (
        (current_version + 1, ValueError),
        (nightly_store.version, FileNotFoundError),
    ):
        with pytest.raises(error):
            restoring.restore_version(store, version)
    assert store.version == current_version and store.read(REPORTS).count() == 9
    retention.expire_reports(store, at(2))
    with pytest.raises(ValueError, match="expired"):
        restoring.restore_version(store, current_version)


def test_merge_duplicate_zones_is_idempotent(spark, town, store):
    maintenance.merge_duplicate_zones(ParquetFolder(spark, town), store)
    tables = (
        ZONES,
        ZONE_EDGES,
        REPORTS,
        APP_USERS,
        SCORE_LOG,
        maintenance.MERGED_ZONES,
    )
    first_run = {table: store.read(table) for table in tables}
    assert not first_run[maintenance.MERGED_ZONES].isEmpty()
    maintenance.merge_duplicate_zones(store, store)
    for table, df in first_run.items():
        assert_same_rows(store.read(table), df)


def test_exported_shells_are_counterclockwise_and_holes_clockwise(spark, town, store):
    folder = score_map.export_score_map(
        store, *load_tables(spark, town, ZONES, POLYGONS, SCORE_LOG)
    )
    windings = {
        (n == 0, sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) > 0)
        for (line,) in spark.read.text(folder).collect()
        for part in json.loads(line)["geometry"]["coordinates"]
        for n, ring in enumerate(part)
    }
    assert windings == {(True, True), (False, False)}
