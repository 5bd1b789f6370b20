from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.primitives.scratch import materialize, scratch_scope, get_checkpoint_dir
from dwellmap.sources.files import FileSystemClient
from dwellmap.sources.store import Store
from dwellmap.sources.tables import SCORE_LOG, ZONE_EDGES, SchemaError, Table
from tests.support import assert_same_rows, make_df

MONDAY = date(2022, 3, 7)
TUESDAY = date(2022, 3, 8)
SCORE_LOG_ROWS = [
    (1, 7, 1.5, MONDAY),
    (2, 7, 2.5, TUESDAY),
    (3, None, None, TUESDAY),
    (4, 8, 3.5, None),
]


@pytest.fixture
def log(spark, store):
    df = make_df(spark, SCORE_LOG, SCORE_LOG_ROWS)
    store.append(SCORE_LOG, df)
    return df


def reopen_store(store):
    return Store(store.spark, store.root)


def test_reads_full_table_or_selected_partitions(store, log):
    assert_same_rows(reopen_store(store).read(SCORE_LOG), SCORE_LOG_ROWS)
    assert_same_rows(
        store.read(SCORE_LOG, ["2022-03-08", "1999-01-01"]), SCORE_LOG_ROWS[1:3]
    )
    assert store.read(ZONE_EDGES).schema == ZONE_EDGES.schema


def test_merge_rewrites_only_partitions_with_deleted_rows(spark, store, log):
    monday_folders = store.folders(SCORE_LOG, [str(MONDAY)])
    updates = make_df(spark, SCORE_LOG, [(5, None, 9.0, TUESDAY)])
    store.merge(SCORE_LOG, updates, outdated=updates.select("zone_id", "score_date"))
    assert_same_rows(store.read(SCORE_LOG).select("log_id"), [(1,), (2,), (4,), (5,)])
    assert store.folders(SCORE_LOG, [str(MONDAY)]) == monday_folders


def test_compaction_rewrites_only_fragmented_partitions(store, log):
    monday_folders = store.folders(SCORE_LOG, [str(MONDAY)])
    store.append(SCORE_LOG, log.filter("log_id > 1"))
    store.compact(SCORE_LOG, max_folders=1)
    assert (
        len(store.folders(SCORE_LOG)) == 3
        and store.folders(SCORE_LOG, [str(MONDAY)]) == monday_folders
    )
    assert_same_rows(store.read(SCORE_LOG), SCORE_LOG_ROWS + SCORE_LOG_ROWS[1:])


def test_keyed_merge_results_are_unchanged_by_journal_compaction(spark, store):
    table = Table("notes", "key bigint, note string", key=("key",), sorted_by="key")

    def merge_rows(rows, *delete_keys):
        store.merge(
            table,
            make_df(spark, table, rows),
            make_df(spark, "key bigint", zip(delete_keys)),
        )

    merge_rows([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")])
    initial_folders = store.folders(table)
    merge_rows([(1, "f"), (1, "f"), (4, "g"), (None, "h")], 1, 2, None)
    merge_rows([(2, "i"), (5, "j")], 4)
    expected = [(1, "f"), (1, "f"), (2, "i"), (3, "d"), (5, "j"), (None, "h")]
    assert store.folders(table) == initial_folders
    for _ in range(2):
        assert_same_rows(reopen_store(store).read(table), expected)
        lookup_keys = make_df(spark, "key bigint", [(4,), (5,), (None,)])
        assert_same_rows(store.lookup(table, lookup_keys), expected[-2:])
        store.fold(table)


def test_journals_and_outboxes_are_compacted_automatically(
    spark, store, log, monkeypatch
):
    monkeypatch.setattr("dwellmap.sources.store._MOST_FOLDERS", 2)
    monkeypatch.setattr(store, "compact", partial(store.compact, max_folders=2))
    table = Table("counter", "key bigint, n bigint", key=("key",), sorted_by="key")
    for n in range(4):
        updates = make_df(spark, table, [(1, n)])
        store.merge(table, updates, updates.select("key"))
        store.add_missing(
            SCORE_LOG, make_df(spark, SCORE_LOG, [(10 + n, 7, 1.0, MONDAY)])
        )
    assert_same_rows(spark.read.parquet(*store.folders(table)), [(1, 3)])
    assert len(store.folders(SCORE_LOG, [str(MONDAY)])) <= 2
    assert store.read(SCORE_LOG).count() == len(SCORE_LOG_ROWS) + 4


def test_purge_removes_only_folders_written_by_same_instance(store, log):
    initial_folders = store.folders(SCORE_LOG)
    reopened_store = reopen_store(store)
    reopened_store.overwrite(SCORE_LOG, log)
    reopened_store.replace(SCORE_LOG, log.limit(0), [str(MONDAY)])
    reopened_store.purge()
    assert reopened_store.unused_folders(SCORE_LOG) == sorted(initial_folders)
    assert_same_rows(reopened_store.read(SCORE_LOG), SCORE_LOG_ROWS[1:])


def test_purge_keeps_recent_versions_readable(store, log):
    store.overwrite(SCORE_LOG, log.filter("log_id > 1"))
    snapshot = store.read(SCORE_LOG)
    snapshot_folders = store.folders(SCORE_LOG)
    store.overwrite(SCORE_LOG, log.filter("log_id > 2"))
    store.purge(spared_versions=1)
    assert store.unused_folders(SCORE_LOG) == sorted(snapshot_folders)
    assert_same_rows(snapshot, SCORE_LOG_ROWS[1:])
    assert_same_rows(store.read(SCORE_LOG), SCORE_LOG_ROWS[2:])


def test_latest_version_lookup_uses_few_existence_checks(store, monkeypatch):
    calls = []
    original_exists = FileSystemClient.exists

    def exists_spy(fs, name):
        calls.append(name)
        return original_exists(fs, name)

    monkeypatch.setattr(FileSystemClient, "exists", exists_spy)
    monkeypatch.delattr(FileSystemClient, "names")
    for version in range(1, 70):
        store.set_mark("version", version)
        calls.clear()
        assert reopen_store(store).mark("version") == version and len(calls) <= 14


def test_failed_transaction_commits_nothing(store, log):
    failing_df = log.select(
        "log_id", "zone_id", F.raise_error(F.lit("disk full")).cast("bigint")
    )
    with pytest.raises(Exception, match="disk full"):
        store.together(
            lambda: store.overwrite(SCORE_LOG, log.limit(1)),
            lambda: store.set_mark("done", True),
            lambda: store.overwrite(ZONE_EDGES, failing_df.toDF(*ZONE_EDGES.columns)),
        )
    for reader in (store, reopen_store(store)):
        assert_same_rows(reader.read(SCORE_LOG), SCORE_LOG_ROWS)
        assert reader.mark("done") is None and not reader.has(ZONE_EDGES)


def test_overwrite_preserves_snapshot_isolation(store, log):
    snapshot = store.read(SCORE_LOG)
    store.overwrite(SCORE_LOG, log.limit(0))
    assert store.read(SCORE_LOG).isEmpty()
    assert_same_rows(snapshot, SCORE_LOG_ROWS)
    assert all(
        any(f in path for f in store.unused_folders(SCORE_LOG))
        for path in snapshot.inputFiles()
    )


def test_conflicting_commit_is_rejected(store):
    concurrent_writer = reopen_store(store)
    store.set_mark("winner", 1)
    with pytest.raises(FileExistsError):
        concurrent_writer.set_mark("winner", 2)


def test_append_rejects_schema_mismatch(store, log):
    with pytest.raises(
        SchemaError, match="score should be double but is string; score_date .* missing"
    ):
        store.append(
            SCORE_LOG, log.withColumn("score", F.lit("high")).drop("score_date")
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not path.exists()
