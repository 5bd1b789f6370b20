"""Streaming jobs must match the batch results despite out-of-order data and crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from dwellmap.plans.rescoring import ZONE_SCORES
from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.queries import jobs_sql, scores_sql, streams_sql
from dwellmap.sources import tables
from dwellmap.sources.parquet import load
from dwellmap.sources.store import Store
from dwellmap.streaming import feeds, presence, stays
from dwellmap.streaming.replay import Feed, replay
from dwellmap.streaming.runner import (
    RETAINED_BATCHES_SETTING,
    build_store_writer,
    read_parquet_stream,
)
from tests.support import assert_same_rows, make_df, run_sql

REPORTS = [tables.REPORTS]
# Maps each job to (streaming inputs, static inputs, output table, reference SQL).
JOBS = {
    stays.keep_zone_scores: (
        REPORTS,
        [tables.ZONES],
        ZONE_SCORES,
        scores_sql.ZONE_SCORES_WITH_USERS_SQL,
    ),
    stays.keep_daily_scores: (
        REPORTS,
        [tables.ZONES],
        stays.DAY_SCORES,
        scores_sql.DAILY_ZONE_SCORES_SQL,
    ),
    stays.keep_timed_stays: (REPORTS, [], stays.TIMED_STAYS, streams_sql.VISITS_SQL),
    presence.keep_live_counts: (
        REPORTS,
        [],
        presence.LIVE_COUNTS,
        streams_sql.USERS_PER_ZONE_SQL,
    ),
    presence.keep_zone_occupancy: (
        REPORTS,
        [],
        presence.OCCUPANCY,
        streams_sql.ZONE_OCCUPANCY_SQL,
    ),
    presence.send_entry_alerts: (
        REPORTS,
        [tables.SCORE_LOG],
        presence.ALERT_OUTBOX,
        streams_sql.ENTRY_ALERTS_SQL,
    ),
    feeds.keep_current_reports: (
        [tables.REPORT_UPLOADS],
        [],
        feeds.CURRENT_REPORTS,
        jobs_sql.LATEST_UPLOADS_SQL,
    ),
    feeds.keep_report_factors: (
        [*REPORTS, tables.ZONE_FACTORS],
        [],
        feeds.REPORT_FACTORS,
        streams_sql.REPORT_FACTORS_SQL,
    ),
    feeds.keep_building_counts: (
        [tables.MAP_CHANGES],
        [tables.POLYGONS, tables.POINTS],
        feeds.BUILDING_COUNTS,
        streams_sql.EDITED_BUILDING_COUNTS_SQL,
    ),
}


@pytest.fixture(scope="module")
def shuffled_runs(spark, town):
    def run_job(job):
        stream_tables, static_tables, *_ = JOBS[job]
        bound_job = partial(
            job, **{table.name: load(spark, town, table) for table in static_tables}
        )
        shuffled_feeds = [
            Feed(t, load(spark, town, t), f"hash({', '.join(t.columns)})")
            for t in stream_tables
        ]
        return replay(spark, bound_job, *shuffled_feeds, deliveries=4)

    return dict(
        zip(JOBS, run_concurrently(spark, *(partial(run_job, job) for job in JOBS)))
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_independent_of_arrival_order(shuffled_runs, town, job):
    *_, table, query = JOBS[job]
    assert_same_rows(shuffled_runs[job].read(table).drop("body"), run_sql(town, query))


@pytest.mark.parametrize("moment", ["before_publishing", "after_publishing"])
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, moment
):
    edges = [(1, 2, 3), (2, 3, 4)]
    input_dir = str(tmp_path / "inbox")
    make_df(spark, tables.ZONE_EDGES, edges).write.parquet(input_dir)

    def run_stream(store):
        stream = read_parquet_stream(spark, input_dir, tables.ZONE_EDGES)
        writer = build_store_writer(
            stream, store, partial(store.append, tables.ZONE_EDGES)
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def simulate_crash(name, text):
        if moment == "after_publishing":
            original_create_text(name, text)
        raise OSError("power cut")

    failing_store = Store(spark, tmp_path / "store")
    original_create_text = failing_store._files.create_text
    monkeypatch.setattr(failing_store._files, "create_text", simulate_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream(failing_store)
    reopened_store = Store(spark, failing_store.root)
    run_stream(reopened_store)
    assert_same_rows(reopened_store.read(tables.ZONE_EDGES), edges)


def test_stream_retains_only_folders_from_recent_batches(spark, store, tmp_path):
    table = tables.ZONE_EDGES
    input_dir = str(tmp_path / "inbox")
    edges = [(n, n, n + 1) for n in range(6)]
    make_df(spark, table, edges).write.option("maxRecordsPerFile", 1).parquet(input_dir)

    def rewrite_table(batch_df):
        store.overwrite(table, store.read(table).union(batch_df))

    spark.conf.set(RETAINED_BATCHES_SETTING, "2")
    try:
        writer = build_store_writer(
            read_parquet_stream(spark, input_dir, table, max_files=1),
            store,
            rewrite_table,
        )
    finally:
        spark.conf.unset(RETAINED_BATCHES_SETTING)
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(store.unused_folders(table)) == 2
    assert_same_rows(store.read(table), edges)
