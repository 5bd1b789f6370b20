"""Erasure and retention must remove rows from every file while keeping scores correct."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellmap.operators import scores
from dwellmap.plans import erasure, report_history, rescoring, retention
from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.primitives.scratch import materialize
from dwellmap.sources.parquet import load_tables
from dwellmap.sources.store import Store
from dwellmap.sources.tables import ERASURE_REQUESTS, REPORT_UPLOADS, REPORTS, ZONES
from dwellmap.streaming import presence, stays
from dwellmap.streaming.replay import Feed, replay
from tests.support import assert_same_rows, collect_sorted_rows


def read_column_from_disk(store: Store, column: str) -> pd.Series:
    pandas_dfs = map(pd.read_parquet, Path(store.root).rglob("*.parquet"))
    return pd.concat(pdf[column] for pdf in pandas_dfs if column in pdf and len(pdf))


def test_erasure_removes_users_from_all_files_and_is_idempotent(spark, town, store):
    reports, uploads, zones, requests = load_tables(
        spark, town, REPORTS, REPORT_UPLOADS, ZONES, ERASURE_REQUESTS
    )
    report_history.archive_reports(store, reports)
    rescoring.score_full_history(store, zones)
    rescoring.rescore_with_uploads(store, uploads, zones)
    all_user_ids = set(read_column_from_disk(store, "user_id").dropna())
    for _ in range(2):
        assert erasure.erase_users(store, requests, zones) == []
        assert all_user_ids - set(read_column_from_disk(store, "user_id")) == {2, 4, 7}
        expected = scores.zone_scores(store.read(REPORTS), zones).drop("ratio")
        assert_same_rows(store.read(rescoring.ZONE_SCORES), expected)


def test_erasure_returns_folders_from_previous_runs_and_raises_if_users_remain(
    spark, town, store, monkeypatch
):
    uploads, zones, requests = load_tables(
        spark, town, REPORT_UPLOADS, ZONES, ERASURE_REQUESTS
    )
    store.overwrite(REPORT_UPLOADS, uploads)
    reopened_store = Store(spark, store.root)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="erased users remain"
    ):
        patch.setattr(erasure, "delete_rows", lambda *_: None)
        erasure.erase_users(reopened_store, requests, zones)
    assert erasure.erase_users(reopened_store, requests, zones) == store.folders(
        REPORT_UPLOADS
    )


def test_erasure_removes_users_from_streaming_aggregates(spark, town):
    reports, zones, requests = load_tables(
        spark, town, REPORTS, ZONES, ERASURE_REQUESTS
    )
    latest_report = (
        reports.dropna(subset=["user_id", "zone_id"]).orderBy(F.desc("ts")).limit(1)
    )
    erased_users = materialize(
        requests.select("user_id").union(latest_report.select("user_id"))
    )
    tables_by_job = {
        presence.keep_live_counts: [presence.LIVE_COUNTS, presence.RECENT_ZONES],
        presence.keep_zone_occupancy: [presence.OCCUPANCY],
        partial(stays.keep_daily_scores, zones=zones): [stays.DAY_SCORES],
    }

    def check_erasure(job, tables):
        actual, expected = (
            replay(spark, job, Feed(REPORTS, REPORTS.conform(df), "id"), deliveries=1)
            for df in (reports, reports.join(erased_users, "user_id", "left_anti"))
        )
        assert collect_sorted_rows(actual.read(tables[0])) != collect_sorted_rows(
            expected.read(tables[0])
        )
        erasure.erase_users(actual, erased_users, zones)
        for table in tables:
            assert_same_rows(actual.read(table), expected.read(table))

    run_concurrently(
        spark, *(partial(check_erasure, *case) for case in tables_by_job.items())
    )


def test_expiry_with_mid_stay_cutoff_removes_old_reports_and_preserves_scores(
    spark, town, store
):
    reports, zones = load_tables(spark, town, REPORTS, ZONES)
    report_history.archive_reports(store, reports)
    summaries = []
    for minute in (5, 20, 20):
        cutoff = datetime(2022, 3, 13, 3, minute)
        assert retention.expire_reports(store, cutoff) == []
        assert (read_column_from_disk(store, "ts") >= cutoff).all()
        assert set(read_column_from_disk(store, "id")) == {
            report_id for report_id, *_ in collect_sorted_rows(store.read(REPORTS))
        }
        summaries.append(collect_sorted_rows(store.read(retention.EXPIRED_STAYS)))
    assert summaries[0] != summaries[1] == summaries[2]
    rescoring.score_full_history(store, zones)
    expected = scores.zone_scores(reports, zones).drop("ratio")
    assert_same_rows(store.read(rescoring.ZONE_SCORES), expected)
