"""A 100-row incremental batch must read a small fraction of a long history and write few rows."""

from datetime import date
from functools import partial
from itertools import product

import pytest

from dwellmap.operators import landuse
from dwellmap.operators import stays as stay_rules
from dwellmap.plans import map_updates, report_history, rescoring
from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    MAP_CHANGES,
    POINTS,
    POLYGONS,
    REPORT_UPLOADS,
    REPORTS,
    ZONE_FACTORS,
    ZONES,
)
from dwellmap.streaming import feeds, presence, stays
from dwellmap.streaming.runner import read_parquet_stream
from tests.metering import MeteredStore
from tests.support import at, block, make_df, collect_sorted_rows, force_small_files

USERS = 4000
DAYS = 12
ZONES_DRAWN = 400
HOUSES = 10_000
BATCH = 100
UPLOAD_BODY = '{"ts":"2022-04-05T08:50:00Z"}'


def make_shop_feature(x: float) -> tuple[str, str]:
    return f'{{"type":"Point","coordinates":[{x},2]}}', '{"shop":"kiosk"}'


def scramble_id(n: int) -> int:
    """Return an OSM ID that is uncorrelated with the feature's location."""
    return n * 7919 % HOUSES


# Historical rows for each table (user n reports from zone n), followed by the next batch.
HISTORY = {
    REPORTS: [
        {
            "id": n,
            "user_id": user,
            "zone_id": user,
            "ts": at(1440 * day + 15 * step - user / 4),
        }
        for n, (day, user, step) in enumerate(
            product(range(DAYS), range(USERS), range(3))
        )
    ],
    REPORT_UPLOADS: [(n, 1, 1, at(0), UPLOAD_BODY) for n in range(10_000)],
    ZONE_FACTORS: [
        (zone, at(1440 * day - 400), at(1440 * day + 90), "rain", 2.0)
        for zone, day in product(range(2 * BATCH), range(DAYS))
    ],
    MAP_CHANGES: [],
    ZONES: [
        {"zone_id": n, "osm_id": -n - 1, "is_big": False, "ratio": 0.3}
        for n in range(USERS)
    ],
    POLYGONS: [
        block(-n - 1, (5000 * n, 0, 5000 * n + 900, 900)) for n in range(ZONES_DRAWN)
    ]
    + [
        block(scramble_id(n), (200 * n, 0, 200 * n + 9, 9), building="yes")
        for n in range(HOUSES)
    ],
    POINTS: [
        {"osm_id": n, "x": 200.0 * n + 1, "y": 1.0, "shop": "kiosk"}
        for n in range(HOUSES)
    ],
}
NEXT_BATCH = {
    REPORTS: [
        {"id": 10**6 + n, "user_id": n, "zone_id": n, "ts": at(1440 * (DAYS - 1) + 31)}
        for n in range(BATCH)
    ],
    # Half of the uploads correct an existing report.
    REPORT_UPLOADS: [
        (3 * n + n % 2 * 10**6, n, n, at(1), UPLOAD_BODY) for n in range(BATCH)
    ],
    ZONE_FACTORS: [],
    MAP_CHANGES: [
        (n, n, "point", "upsert", at(0), *make_shop_feature(200 * n + 202))
        for n in range(BATCH)
    ],
}
# Maps each job to its (streaming, static) input tables.
JOBS = {
    stays.keep_zone_scores: ([REPORTS], [ZONES]),
    stays.keep_timed_stays: ([REPORTS], []),
    presence.keep_live_counts: ([REPORTS], []),
    feeds.keep_current_reports: ([REPORT_UPLOADS], []),
    feeds.keep_report_factors: ([REPORTS, ZONE_FACTORS], []),
    feeds.keep_building_counts: ([MAP_CHANGES], [POLYGONS, POINTS]),
}


@pytest.fixture(scope="module", autouse=True)
def small_files(spark):
    with force_small_files(spark):
        yield


def make_history_df(spark, table):
    return make_df(spark, table, HISTORY[table])


@pytest.fixture(scope="module")
def last_batches(spark, tmp_path_factory):
    def run_job(job, folder):
        streaming_tables, static_tables = JOBS[job]

        def process_batch(store, rows_by_table):
            for table in streaming_tables:
                make_df(spark, table, rows_by_table[table]).write.parquet(
                    f"{folder}/{table.name}", "append"
                )
            streams = (
                read_parquet_stream(spark, f"{folder}/{table.name}", table)
                for table in streaming_tables
            )
            writer = job(
                store,
                *streams,
                *(make_history_df(spark, table) for table in static_tables),
            )
            writer.trigger(availableNow=True).start().awaitTermination()
            return store

        return process_batch(
            MeteredStore(process_batch(Store(spark, folder / "store"), HISTORY)),
            NEXT_BATCH,
        )

    runs = (partial(run_job, job, tmp_path_factory.mktemp("stream")) for job in JOBS)
    return dict(zip(JOBS, run_concurrently(spark, *runs)))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_micro_batch_io_is_proportional_to_batch_size(last_batches, job):
    assert 0 < last_batches[job].rows_written() < 12 * BATCH
    assert last_batches[job].share_read() < 0.1


def test_rescoring_reads_only_users_with_uploads(spark, store, monkeypatch):
    report_history.archive_reports(store, make_history_df(spark, REPORTS))
    rescoring.score_full_history(store, make_history_df(spark, ZONES))
    captured_dfs = []
    original_stay_counts = stay_rules.stay_counts
    monkeypatch.setattr(
        stay_rules,
        "stay_counts",
        lambda df, n: captured_dfs.append(df) or original_stay_counts(df, n),
    )
    metered_store = MeteredStore(store)
    uploads = make_df(spark, REPORT_UPLOADS, NEXT_BATCH[REPORT_UPLOADS])
    rescoring.rescore_with_uploads(
        metered_store, uploads, make_history_df(spark, ZONES)
    )
    assert [
        sorted(collect_sorted_rows(df.select("user_id").distinct()))
        for df in captured_dfs
    ] == [list(zip(range(BATCH)))]
    assert (
        metered_store.rows_written() < 12 * BATCH and metered_store.share_read() < 0.1
    )


def test_ratio_update_reads_and_joins_only_features_near_changes(
    spark, store, monkeypatch
):
    map_updates.save_map(
        store, make_history_df(spark, POLYGONS), make_history_df(spark, POINTS)
    )
    store.overwrite(map_updates.ZONE_RATIOS, make_history_df(spark, ZONES))
    row_counts = []
    original_zone_ratios = landuse.zone_ratios

    def spy_zone_ratios(*args):
        row_counts.extend(df.count() for df in args[:3])
        return original_zone_ratios(*args)

    monkeypatch.setattr(landuse, "zone_ratios", spy_zone_ratios)
    metered_store = MeteredStore(store)
    changes = make_df(spark, MAP_CHANGES, NEXT_BATCH[MAP_CHANGES])
    map_updates.update_ratios_for_changes(
        metered_store, make_history_df(spark, ZONES), changes
    )
    assert row_counts == [5, 30, 25]
    assert (
        metered_store.rows_written() < 12 * BATCH and metered_store.share_read() < 0.1
    )
