"""User erasure: deleting all of a user's data from a store."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from dwellmap.plans.databases import REPORTED_ZONES
from dwellmap.plans.deletion import bar_earlier_versions, delete_rows
from dwellmap.plans.report_history import REJECTED_UPLOADS, REPORT_DAYS, SAMPLED_USERS
from dwellmap.plans.rescoring import STAY_WEIGHTS, update_scores
from dwellmap.plans.retention import EXPIRED_STAYS
from dwellmap.primitives.relational import semi_join_null_safe, union_all_by_name
from dwellmap.primitives.scratch import materialize, scratch_scope
from dwellmap.rules import ScoreRules
from dwellmap.sources.store import Store
from dwellmap.sources.tables import APP_USERS, REPORT_UPLOADS, REPORTS, USER_REVIEWS
from dwellmap.streaming import presence, stays
from dwellmap.streaming.feeds import CURRENT_REPORTS

# Every table in the library that contains user-level data.
PERSONAL_TABLES = (
    *(REPORTS, REPORT_DAYS, REPORT_UPLOADS, APP_USERS, USER_REVIEWS, REJECTED_UPLOADS),
    *(REPORTED_ZONES, STAY_WEIGHTS, EXPIRED_STAYS, SAMPLED_USERS, CURRENT_REPORTS),
    *(stays.REPORT_HISTORY, stays.DAILY_RUNS, stays.ACTIVE_DAYS, stays.TIMED_STAYS),
    *(
        presence.LAST_SIGHTINGS,
        presence.ZONE_VISITORS,
        presence.PRESENCES,
        presence.ALERT_OUTBOX,
    ),
)


def erase_users(
    store: Store,
    requests: DataFrame,
    zones: DataFrame,
    rules: ScoreRules = ScoreRules(),
) -> list[str]:
    """Delete all rows for each requested ``user_id`` and remove the users from all aggregates.

    Scores, day scores, live counts and occupancy are recomputed without these users. All tables are
    updated in one transaction, which commits only after verifying that none of the users remain.
    The score log is a historical record and is left unchanged. The operation is idempotent, and
    earlier versions can no longer be restored.

    Superseded files still contain the rows. Those written by this run are purged. The library never
    deletes other files, so the directories from earlier runs are returned. Erasure is complete only
    once the caller has deleted them, along with any streaming inbox and checkpoint.
    """
    existing_tables = [table for table in PERSONAL_TABLES if store.has(table)]
    if not existing_tables:
        return []
    with scratch_scope(), store.transaction():
        users = materialize(requests.select("user_id").dropna().distinct())
        if store.has(STAY_WEIGHTS):
            update_scores(store, users, store.read(STAY_WEIGHTS).limit(0), zones, rules)
        corrections = _plan_stream_corrections(store, users, zones)
        store.together(
            *(partial(delete_rows, store, table, users) for table in existing_tables)
        )
        store.together(partial(bar_earlier_versions, store), *corrections)
        if not semi_join_null_safe(
            union_all_by_name(store.read(t).select("user_id") for t in existing_tables),
            users,
        ).isEmpty():
            raise RuntimeError(f"erased users remain in {store.root}")
    store.purge()
    return [
        folder for table in existing_tables for folder in store.unused_folders(table)
    ]


def _plan_stream_corrections(
    store: Store, users: DataFrame, zones: DataFrame
) -> list[Callable[[], None]]:
    """Find the streaming aggregates that include the users and return tasks to recompute them."""
    tasks = []
    if store.has(presence.LIVE_COUNTS):
        sightings = store.lookup(presence.LAST_SIGHTINGS, users)
        tasks.append(partial(presence.recount_after_removal, store, sightings))
    if store.has(presence.OCCUPANCY):
        affected_slots = store.lookup(presence.PRESENCES, users)
        tasks.append(partial(presence.recount_windows, store, affected_slots))
    if store.has(stays.DAY_SCORES):
        affected_days = store.partitions_of(
            stays.DAILY_RUNS, store.lookup(stays.DAILY_RUNS, users)
        )
        tasks.append(partial(stays.rescore_days, store, affected_days, zones))
    return tasks
