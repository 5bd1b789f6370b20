"""Streaming jobs that maintain stays and zone scores from the report stream.

All three jobs store the reports partitioned by day, along with run-length encoded runs for each
user-day. A micro-batch recomputes runs only for the user-days it affects. Results that span
midnight are then derived from the runs of adjacent days, which are far fewer than the reports.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellmap.functions import times
from dwellmap.operators import scores, stays
from dwellmap.plans.rescoring import STAY_WEIGHTS, update_scores
from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.primitives.relational import (
    semi_join_null_safe,
    join_totals,
    union_all_by_name,
)
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import DAILY_SCORES, ScoreRules, VisitRules
from dwellmap.sources.layout import KeyRanges
from dwellmap.sources.store import Store
from dwellmap.sources.tables import Table, partition_by_date
from dwellmap.streaming.runner import get_earliest_date, build_store_writer

REPORT_HISTORY = Table(
    "report_trail",
    "id bigint, user_id bigint, zone_id bigint, ts timestamp_ntz, day date",
    partition_by_date("day", "day"),
    sorted_by="user_id",
)
_RUN_DDL = """first_id bigint, user_id bigint, zone_id bigint, start_ts timestamp_ntz,
    end_ts timestamp_ntz, reports bigint"""
_USER_DAY_KEY = ("user_id", "day")
DAILY_RUNS = Table(
    "daily_runs",
    f"{_RUN_DDL}, day date",
    partition_by_date("day", "day"),
    _USER_DAY_KEY,
    sorted_by="user_id",
)
ACTIVE_DAYS = Table(
    "active_days", "user_id bigint, day date", key=_USER_DAY_KEY, sorted_by="user_id"
)
TIMED_STAYS = Table(
    "timed_stays",
    _RUN_DDL,
    partition_by_date("day", "end_ts"),
    key=("first_id", "end_ts"),
)
DAY_SCORES = Table(
    "day_scores",
    "zone_id bigint, score_date date, users bigint, score double",
    partition_by_date("score_date", "score_date"),
)
_DAILY_RULES_KEY = "day-scores/rules"


def keep_zone_scores(
    store: Store, reports: DataFrame, zones: DataFrame, rules: ScoreRules = ScoreRules()
) -> DataStreamWriter:
    """Incrementally maintain ``rescoring.ZONE_SCORES`` over all reports received so far.

    Stay reports on the user-days around a batch are counted before and after applying it, and the
    delta is added to the stored counts. A run truncated at the boundary of those days is either
    unchanged or a stay in both versions, so the delta is exact.
    """

    def process_batch(batch: DataFrame) -> None:
        user_days = materialize(
            _expand_to_adjacent_active_days(store, batch, rules.min_reports)
        )
        days = store.partitions_of(DAILY_RUNS, user_days)
        users = user_days.select("user_id").distinct()
        user_ranges = KeyRanges.of(users, "user_id")
        new_days = user_days.filter("is_new").select(*_USER_DAY_KEY)

        def read_signed_runs(sign: int) -> DataFrame:
            runs = semi_join_null_safe(
                store.read(DAILY_RUNS, days, user_ranges),
                user_days.select(*_USER_DAY_KEY),
            )
            return runs.drop("day").withColumn("sign", F.lit(sign))

        previous_runs = read_signed_runs(-1)
        store.together(
            lambda: _update_runs(store, batch),
            lambda: store.merge(ACTIVE_DAYS, new_days, new_days),
        )
        signed_runs = stays.merge_consecutive_runs(
            materialize(previous_runs.union(read_signed_runs(1))), within=["sign"]
        )
        counts = (
            union_all_by_name(
                [
                    store.lookup(STAY_WEIGHTS, users),
                    _count_stay_reports(signed_runs, rules, "sign"),
                ]
            )
            .groupBy("user_id", "zone_id")
            .agg(F.expr("sum(coalesce(sign, 1) * stay_reports) AS stay_reports"))
        )
        update_scores(store, users, counts.filter("stay_reports > 0"), zones, rules)

    return build_store_writer(_select_history_columns(reports), store, process_batch)


def keep_daily_scores(
    store: Store, reports: DataFrame, zones: DataFrame, rules: ScoreRules = DAILY_SCORES
) -> DataStreamWriter:
    """Incrementally maintain ``DAY_SCORES``. A report rewrites only its own date partition."""

    def process_batch(batch: DataFrame) -> None:
        store.set_mark(_DAILY_RULES_KEY, asdict(rules))
        rescore_days(store, _update_runs(store, batch), zones)

    return build_store_writer(
        _select_history_columns(reports).filter("ts IS NOT NULL"), store, process_batch
    )


def rescore_days(store: Store, days: set[str], zones: DataFrame) -> None:
    """Recompute ``DAY_SCORES`` for the given ISO dates using the rules stored by the stream."""
    rules = ScoreRules(**store.mark(_DAILY_RULES_KEY))
    runs = store.read(DAILY_RUNS, days).withColumnRenamed("day", "score_date")
    histogram = scores.build_weight_histogram(
        _count_stay_reports(runs, rules, "score_date"), rules, ["score_date"]
    )
    store.replace(
        DAY_SCORES, scores.compute_scores_from_histogram(histogram, zones, rules), days
    )


def keep_timed_stays(
    store: Store, reports: DataFrame, rules: VisitRules = VisitRules()
) -> DataStreamWriter:
    """Incrementally maintain ``TIMED_STAYS`` as new reports extend, merge or split visits."""
    max_gap = times.minutes(rules.max_gap_minutes)

    def find_affected_stays(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each user's cutoff time and the stored stays that the batch may change.

        A stay that ended more than ``max_gap`` before its user's earliest new report cannot change.
        """
        cutoffs = materialize(
            batch.groupBy("user_id").agg((F.min("ts") - max_gap).alias("since"))
        )
        stored_stays = store.read_since(
            TIMED_STAYS, get_earliest_date(cutoffs, "since")
        ).join(cutoffs, "user_id")
        return cutoffs, materialize(
            stored_stays.filter("end_ts >= since").drop("since")
        )

    def process_batch(batch: DataFrame) -> None:
        _, (cutoffs, stale_stays) = store.together(
            lambda: _update_runs(store, batch, rules.max_gap_minutes),
            lambda: find_affected_stays(batch),
        )
        # A run in progress at `since` is either a stale stay or has too few reports to be long.
        earliest_starts = stale_stays.groupBy("user_id").agg(
            F.expr("min(start_ts) AS earliest")
        )
        horizon = F.least("earliest", F.col("since") - max_gap * rules.min_reports)
        user_bounds = cutoffs.join(earliest_starts, "user_id", "left").withColumn(
            "horizon", horizon
        )
        recent_runs = store.read_since(
            DAILY_RUNS, get_earliest_date(user_bounds, "horizon")
        )
        recent_runs = join_totals(recent_runs, user_bounds, "user_id").filter(
            "end_ts >= horizon"
        )
        runs = stays.merge_consecutive_runs(
            materialize(TIMED_STAYS.conform(recent_runs)), rules.max_gap_minutes
        )
        updated_stays = stays.filter_stays(runs, rules.min_reports).join(
            cutoffs, "user_id"
        )
        store.merge(
            TIMED_STAYS,
            updated_stays.filter("end_ts >= since"),
            stale_stays.select(*TIMED_STAYS.key),
        )

    return build_store_writer(
        stays.filter_traceable_reports(_select_history_columns(reports)),
        store,
        process_batch,
    )


def _select_history_columns(reports: DataFrame) -> DataFrame:
    return reports.select(
        "id", "user_id", "zone_id", "ts", times.date_of("ts").alias("day")
    )


def _expand_to_adjacent_active_days(
    store: Store, batch: DataFrame, num_days: int
) -> DataFrame:
    """Return the batch's user-days plus the user's ``num_days`` active days on either side."""
    batch_days = batch.select(*_USER_DAY_KEY).withColumn("is_touched", F.lit(True))
    stored_days = store.lookup(ACTIVE_DAYS, batch.select("user_id").distinct())
    days = (
        batch_days.union(stored_days.withColumn("is_touched", F.lit(False)))
        .groupBy(*_USER_DAY_KEY)
        .agg(
            F.expr("bool_or(is_touched) AS is_touched"),
            F.expr("bool_and(is_touched) AS is_new"),
        )
    )
    window = (
        Window.partitionBy("user_id").orderBy("day").rowsBetween(-num_days, num_days)
    )
    return days.withColumn("is_near", F.bool_or("is_touched").over(window)).filter(
        "is_near"
    )


def _update_runs(
    store: Store, batch: DataFrame, max_gap_minutes: int | None = None
) -> set[str]:
    """Append a batch to the history, recompute runs for its user-days, and return its dates."""
    days, user_ranges, user_days = run_concurrently(
        store.spark,
        lambda: store.partitions_of(REPORT_HISTORY, batch),
        lambda: KeyRanges.of(batch, "user_id"),
        lambda: materialize(batch.select("user_id", "day").distinct()),
    )
    history = semi_join_null_safe(
        store.read(REPORT_HISTORY, days, user_ranges), user_days
    ).unionByName(batch)

    def recompute_runs() -> None:
        store.merge(
            DAILY_RUNS,
            stays.compute_zone_runs(history, max_gap_minutes, ["day"]),
            user_days,
        )

    store.together(lambda: store.append(REPORT_HISTORY, batch), recompute_runs)
    store.compact(REPORT_HISTORY)
    return days


def _count_stay_reports(
    runs: DataFrame, rules: ScoreRules, *group_cols: str
) -> DataFrame:
    grouped = stays.filter_stays(runs, rules.min_reports).groupBy(
        "user_id", "zone_id", *group_cols
    )
    return grouped.agg(F.expr("sum(reports) AS stay_reports"))
