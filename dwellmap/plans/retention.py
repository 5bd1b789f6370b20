"""Delete expired reports while keeping the all-time scores exact.

Scoring needs two things from the deleted reports: how many were stay reports, and each user's last
(open) run, which later reports may continue. A summary table stores these as two counts per user
and zone, with no position, timestamp or report id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators import stays
from dwellmap.plans.deletion import bar_earlier_versions, delete_rows
from dwellmap.plans.report_history import REPORT_DAYS
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize, scratch_scope
from dwellmap.rules import ScoreRules
from dwellmap.sources.store import NULL_PARTITION, Store
from dwellmap.sources.tables import REPORTS, Table

EXPIRED_STAYS = Table(
    "expired_stays",
    "user_id bigint, zone_id bigint, stay_reports bigint, open_reports bigint",
    sorted_by="user_id",
)
_MIN_ID = -(1 << 63)


def expire_reports(
    store: Store, cutoff: datetime, rules: ScoreRules = ScoreRules()
) -> list[str]:
    """Summarize and delete the reports whose timestamp is null or before ``cutoff``.

    Partitions after the cutoff are not read, and all tables are updated atomically. The operation
    is idempotent. A late-arriving report from an expired period is treated as coming after the
    summary. Superseded files written by this run are removed; those from earlier runs are returned
    for the caller to clean up. Earlier versions cannot be restored afterwards.
    """
    cutoff_day = str(cutoff.date())
    is_retained = F.expr(f"(ts >= TIMESTAMP_NTZ '{cutoff.isoformat(' ')}') IS TRUE")
    with scratch_scope(), store.transaction():
        store.fold(REPORTS)
        partitions = {day for day in store.partitions(REPORTS) if day <= cutoff_day} | {
            NULL_PARTITION
        }
        reports = store.read(REPORTS, partitions)
        summary = store.read(EXPIRED_STAYS)
        expired_ids = reports.filter(~is_retained).select("id")
        runs = materialize(_continue_open_runs(summary, reports.filter(~is_retained)))
        last_run = F.expr("max(struct(start_ts, first_id, zone_id, reports)) AS run")
        open_runs = (
            runs.groupBy("user_id")
            .agg(last_run)
            .selectExpr(
                "user_id",
                "run.zone_id",
                f"IF(run.reports >= {rules.min_reports}, -run.reports, 0) AS stay_reports",
                "run.reports AS open_reports",
            )
        )
        new_summary = (
            union_all_by_name(
                [
                    _combine_stay_counts(summary, runs, rules),
                    open_runs.filter("zone_id IS NOT NULL"),
                ]
            )
            .groupBy("user_id", "zone_id")
            .agg(
                *(
                    F.expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in EXPIRED_STAYS.columns[2:]
                )
            )
        )
        store.together(
            lambda: store.overwrite(EXPIRED_STAYS, new_summary),
            lambda: store.replace(REPORTS, reports.filter(is_retained), partitions),
            lambda: delete_rows(store, REPORT_DAYS, expired_ids),
        )
        bar_earlier_versions(store)
    store.purge()
    return store.unused_folders(REPORTS) + store.unused_folders(REPORT_DAYS)


def compute_all_time_stay_counts(
    summary: DataFrame, reports: DataFrame, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """Return ``stay_reports`` per user and zone across both expired and retained reports."""
    counts = _combine_stay_counts(summary, _continue_open_runs(summary, reports), rules)
    return counts.groupBy("user_id", "zone_id").agg(
        F.expr("sum(stay_reports) AS stay_reports")
    )


def _continue_open_runs(summary: DataFrame, reports: DataFrame) -> DataFrame:
    """Group reports into runs, letting each user's first run continue the summary's open run."""
    open_runs = summary.filter("open_reports > 0").selectExpr(
        "user_id", f"{_MIN_ID}L AS first_id", "zone_id", "open_reports AS reports"
    )
    return stays.merge_consecutive_runs(
        union_all_by_name([stays.reports_to_runs(reports), open_runs])
    )


def _combine_stay_counts(
    summary: DataFrame, runs: DataFrame, rules: ScoreRules
) -> DataFrame:
    """Union the summary's finalized stay counts with those of the subsequent runs."""
    finalized = summary.filter("stay_reports > 0").drop("open_reports")
    new_stays = stays.filter_stays(runs, rules.min_reports)
    return finalized.union(new_stays.select("user_id", "zone_id", "reports"))
