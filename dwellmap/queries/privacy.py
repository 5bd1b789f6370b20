"""Queries that run an erasure, retention or anonymization job on a new store and summarize it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmap.operators import scores, stays, upkeep
from dwellmap.plans import erasure, private_release, rescoring, retention
from dwellmap.plans.report_history import archive_reports
from dwellmap.primitives.relational import join_null_safe, union_all_by_name
from dwellmap.primitives.scratch import materialize
from dwellmap.queries.jobs import FOUR_WEEK_PERIOD
from dwellmap.rules import ScoreRules
from dwellmap.sources.parquet import load, load_tables
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    APP_USERS,
    ERASURE_REQUESTS,
    REPORT_UPLOADS,
    REPORTS,
    SCORE_LOG,
    USER_REVIEWS,
    ZONES,
)
from dwellmap.streaming.presence import ALERT_OUTBOX, build_entry_alerts
from dwellmap.streaming.stays import TIMED_STAYS

WEEKLY_CUTOFFS = (datetime(2022, 3, 14), datetime(2022, 3, 21))

# Tables in the erasure summary, mapped to the SQL expression that groups their rows by zone.
_ZONE_EXPR_BY_TABLE = {
    REPORTS: "zone_id",
    REPORT_UPLOADS: "zone_id",
    APP_USERS: "last_zone_id",
    USER_REVIEWS: "bigint(NULL)",
    rescoring.STAY_WEIGHTS: "zone_id",
    TIMED_STAYS: "zone_id",
    ALERT_OUTBOX: "zone_id",
    rescoring.ZONE_SCORES: "zone_id",
}


def erase_users(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Return row counts and scores per table and zone, before and after erasing users."""
    store = Store.fresh(spark, "erasure", store_path)
    reports, zones, score_log, requests = load_tables(
        spark, folder, REPORTS, ZONES, SCORE_LOG, ERASURE_REQUESTS
    )
    initial_data = {
        t: load(spark, folder, t) for t in (REPORT_UPLOADS, APP_USERS, USER_REVIEWS)
    } | {
        REPORTS: reports,
        TIMED_STAYS: stays.timed_stays(reports),
        ALERT_OUTBOX: build_entry_alerts(reports, score_log).distinct(),
    }
    store.together(
        *(partial(store.overwrite, table, df) for table, df in initial_data.items())
    )
    rescoring.score_full_history(store, zones)

    before = materialize(
        _summarize_by_table_and_zone(store, "rows_before", "old_score")
    )
    erasure.erase_users(store, requests, zones)
    after = _summarize_by_table_and_zone(store, "rows_after", "new_score")
    return (
        join_null_safe(before, after, ["saved_table", "zone_id"], "left")
        .fillna(0, ["rows_after"])
        .select(
            "saved_table",
            "zone_id",
            "rows_before",
            "rows_after",
            "old_score",
            "new_score",
        )
    )


def expire_old_reports(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS,
    store_path: str | None = None,
) -> DataFrame:
    """Expire old reports and return each zone's retained report count and all-time score."""
    reports, zones = load_tables(spark, folder, REPORTS, ZONES)
    store = Store.fresh(spark, "retention", store_path)
    rules = ScoreRules()
    archive_reports(store, reports)
    for cutoff in cutoffs:
        retention.expire_reports(store, cutoff, rules)

    retained_reports = store.read(REPORTS)
    expired_stays = store.read(retention.EXPIRED_STAYS)
    stay_counts = materialize(
        retention.compute_all_time_stay_counts(expired_stays, retained_reports, rules)
    )
    zone_totals = stay_counts.groupBy("zone_id").agg(
        F.expr("sum(stay_reports) AS stay_reports")
    )
    zone_scores = scores.compute_scores_from_histogram(
        scores.build_weight_histogram(stay_counts, rules), zones, rules
    )
    return (
        zones.select("zone_id")
        .join(
            upkeep.count_by_zone(retained_reports, "zone_id", "kept_reports"),
            "zone_id",
            "left",
        )
        .join(zone_totals, "zone_id", "left")
        .join(zone_scores.drop("ratio"), "zone_id", "left")
        .fillna(0, ["kept_reports", "stay_reports", "users"])
    )


def publish_private_presence(
    spark: SparkSession,
    folder: str,
    period: tuple[date, date] = FOUR_WEEK_PERIOD,
    epsilon: float = 1.0,
    seed: str = "public example",
    store_path: str | None = None,
) -> DataFrame:
    """Publish and return differentially private user counts per zone and day.

    Privacy requires a secret ``seed``. The default only makes this query reproducible; it is
    public and provides no protection.
    """
    store = Store.fresh(spark, "release", store_path)
    reports, zones = load_tables(spark, folder, REPORTS, ZONES)
    private_release.publish_presence(store, reports, zones, period, seed, epsilon)
    return store.read(private_release.PRIVATE_PRESENCE)


def _summarize_by_table_and_zone(store: Store, count: str, score: str) -> DataFrame:
    all_rows = union_all_by_name(
        store.read(table).selectExpr(
            f"'{'stream_entry_alerts' if table is ALERT_OUTBOX else table.name}' AS saved_table",
            f"{zone_expr} AS zone_id",
            f"{'score' if table is rescoring.ZONE_SCORES else 'double(NULL)'} AS score",
        )
        for table, zone_expr in _ZONE_EXPR_BY_TABLE.items()
    )
    return all_rows.groupBy("saved_table", "zone_id").agg(
        F.count("*").alias(count), F.max("score").alias(score)
    )
