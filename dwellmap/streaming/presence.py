"""Presence tracking on the report stream: live counts, hourly occupancy and entry alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellmap.functions import times
from dwellmap.operators.habits import get_last_seen, filter_complete_reports
from dwellmap.operators.score_history import get_daily_scores
from dwellmap.operators.scores import cap_score
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import HIGH_SCORE_THRESHOLD
from dwellmap.sources.store import Store
from dwellmap.sources.tables import Table, partition_by_date
from dwellmap.streaming.runner import build_store_writer

_SIGHTING_DDL = "user_id bigint, zone_id bigint, ts timestamp_ntz"
LAST_SIGHTINGS = Table(
    "last_sightings", _SIGHTING_DDL, key=("user_id",), sorted_by="user_id"
)
# A copy of LAST_SIGHTINGS, sorted for lookups by zone.
ZONE_VISITORS = Table(
    "zone_visitors", _SIGHTING_DDL, key=("zone_id", "user_id"), sorted_by="zone_id"
)
LIVE_COUNTS = Table(
    "live_counts",
    "zone_id bigint, live_count bigint, recent_count bigint, last_ts timestamp_ntz",
    key=("zone_id",),
    sorted_by="zone_id",
)
# Zones with recent users: the only ones whose counts can change just because time advances.
RECENT_ZONES = Table(
    "recent_zones", "zone_id bigint, oldest_ts timestamp_ntz", key=("zone_id",)
)
PRESENCES = Table(
    "presences",
    "zone_id bigint, slot timestamp_ntz, user_id bigint, reports bigint",
    partition_by_date("day", "slot"),
)
OCCUPANCY = Table(
    "occupancy",
    "zone_id bigint, window_start timestamp_ntz, reports bigint, users bigint",
    partition_by_date("day", "window_start"),
    key=("zone_id", "window_start"),
)
ALERT_OUTBOX = Table(
    "alert_outbox",
    "user_id bigint, zone_id bigint, alert_date date, score double",
    partition_by_date("alert_date", "alert_date"),
)
_LATEST_REPORT = "live-counts/latest-report"
_RECENT_MINUTES = "live-counts/recent-minutes"
_SLOT_OFFSETS_KEY = "occupancy/slot-offsets"
_WINDOWS_PER_BLOCK = 16


def keep_live_counts(
    store: Store, reports: DataFrame, recent_minutes: int = 60
) -> DataStreamWriter:
    """Incrementally update ``LAST_SIGHTINGS`` and ``LIVE_COUNTS``.

    Streaming state holds one row per user. Recency is relative to the maximum event time across all
    reports. Each batch recomputes counts for the zones its users left or entered, and for zones
    where a user has aged out of the recency window.
    """

    def process_batch(batch_df: DataFrame) -> None:
        previous_keys = store.lookup(LAST_SIGHTINGS, batch_df.select("user_id")).select(
            *ZONE_VISITORS.key
        )
        previous_ts = store.mark(_LATEST_REPORT)
        *_, (latest_ts,) = store.together(
            lambda: store.merge(
                LAST_SIGHTINGS, batch_df, outdated=batch_df.select("user_id")
            ),
            lambda: store.merge(ZONE_VISITORS, batch_df, outdated=previous_keys),
            lambda: batch_df.select(
                F.greatest(F.max("ts").cast("string"), F.lit(previous_ts))
            ).first(),
        )
        store.set_mark(_LATEST_REPORT, latest_ts)
        store.set_mark(_RECENT_MINUTES, recent_minutes)
        stale_zones = store.read(RECENT_ZONES).filter(
            F.col("oldest_ts") < _get_recency_cutoff(store)
        )
        _update_live_counts(
            store, union_all_by_name([batch_df, previous_keys, stale_zones])
        )

    return build_store_writer(
        get_last_seen(reports), store, process_batch, mode="update"
    )


def recount_after_removal(store: Store, removed: DataFrame) -> None:
    """Update ``LIVE_COUNTS`` after deleting sightings, which may lower the maximum event time."""
    latest_ts = store.read(ZONE_VISITORS).selectExpr("string(max(ts))").first()[0]
    store.set_mark(_LATEST_REPORT, latest_ts)
    recent_zones = store.read(LIVE_COUNTS).filter(
        F.col("last_ts") >= _get_recency_cutoff(store)
    )
    _update_live_counts(store, union_all_by_name([removed, recent_zones]))


def keep_zone_occupancy(
    store: Store, reports: DataFrame, slot_minutes: int = 15, slots_per_window: int = 4
) -> DataStreamWriter:
    """Maintain ``OCCUPANCY``: report and user counts per zone in windows sliding by one slot.

    Reports are pre-aggregated by zone, slot and user. Windows that overlap a batch's slots are
    recomputed from those aggregates.
    """
    slot_seconds = 60 * slot_minutes
    slot = times.period_start(times.period_index("ts", slot_seconds), slot_seconds)

    def process_batch(batch_df: DataFrame) -> None:
        store.set_mark(
            _SLOT_OFFSETS_KEY, [n * slot_minutes for n in range(slots_per_window)]
        )
        store.append(
            PRESENCES,
            batch_df.groupBy(*batch_df.columns).agg(F.expr("count(*) AS reports")),
        )
        store.compact(PRESENCES)
        # New reports only add to a window, so every affected one is upserted and none is deleted.
        windows, counts = _compute_window_counts(store, batch_df)
        store.merge(OCCUPANCY, counts, outdated=windows.limit(0))

    valid_reports = reports.filter("zone_id IS NOT NULL AND ts IS NOT NULL")
    return build_store_writer(
        valid_reports.select("zone_id", slot.alias("slot"), "user_id"),
        store,
        process_batch,
    )


def recount_windows(store: Store, changed: DataFrame) -> None:
    """Recompute ``OCCUPANCY`` for every window containing a changed ``zone_id`` and ``slot``."""
    windows, counts = _compute_window_counts(store, changed)
    store.merge(OCCUPANCY, counts, outdated=windows)


def send_entry_alerts(
    store: Store,
    reports: DataFrame,
    score_log: DataFrame,
    high: float = HIGH_SCORE_THRESHOLD,
) -> DataStreamWriter:
    """Append an alert to ``ALERT_OUTBOX`` when a user is in a zone that scored high the day before.

    Alerts are deduplicated against the outbox, so only one is sent per user, zone and day.
    """
    alerts = build_entry_alerts(reports, score_log, high)
    return build_store_writer(
        alerts, store, lambda df: store.add_missing(ALERT_OUTBOX, df)
    )


def build_entry_alerts(
    reports: DataFrame, score_log: DataFrame, high: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Build an alert per report (batch or streaming) in a zone that scored high the day before."""
    high_score_zones = materialize(
        get_daily_scores(score_log)
        .filter(F.col("score") >= high)
        .select(
            "zone_id",
            F.date_add("score_date", 1).alias("alert_date"),
            cap_score(F.col("score")).alias("score"),
        )
    )
    entries = filter_complete_reports(reports).select(
        "user_id", "zone_id", times.date_of("ts").alias("alert_date")
    )
    return entries.join(high_score_zones, ["zone_id", "alert_date"])


def _compute_window_counts(
    store: Store, changed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the windows that overlap the changed slots, and counts for the non-empty ones.

    Windows are indexed by their first slot and grouped into blocks per zone, each with a bitmask of
    changed windows. Presence rows are shuffled by block before being exploded into their windows.
    """
    offsets = store.mark(_SLOT_OFFSETS_KEY)
    overlap = len(offsets) - 1
    slot_seconds = 60 * (offsets[1] if overlap else 1)
    slot_index = times.period_index("slot", slot_seconds)
    block_start = f"block * {_WINDOWS_PER_BLOCK}"
    block_end = f"(block + 1) * {_WINDOWS_PER_BLOCK} - 1"

    def explode_changed_windows(df: DataFrame, low: str, high: str) -> DataFrame:
        exploded_df = df.selectExpr("*", f"explode(sequence({low}, {high})) AS number")
        flagged_df = exploded_df.filter(
            f"getbit(marks, int(number % {_WINDOWS_PER_BLOCK})) = 1"
        )
        return flagged_df.withColumn(
            "window_start", times.period_start(F.col("number"), slot_seconds)
        )

    blocks = materialize(
        changed.select(
            "zone_id",
            F.explode(F.sequence(slot_index - overlap, slot_index)).alias("number"),
        )
        .groupBy("zone_id", F.expr(f"number DIV {_WINDOWS_PER_BLOCK} AS block"))
        .agg(
            F.expr(
                f"bit_or(shiftleft(1L, int(number % {_WINDOWS_PER_BLOCK}))) AS marks"
            )
        )
    )
    slots = (
        blocks.select("block")
        .distinct()
        .selectExpr(
            f"explode(sequence({block_start}, {block_end} + {overlap})) AS number"
        )
        .select(times.period_start(F.col("number"), slot_seconds).alias("slot"))
    )
    block_ids_expr = f"sequence((slot_no - {overlap}) DIV {_WINDOWS_PER_BLOCK}, slot_no DIV {_WINDOWS_PER_BLOCK})"
    presence_df = (
        store.read(PRESENCES, store.partitions_of(PRESENCES, slots))
        .withColumn("slot_no", slot_index)
        .selectExpr("*", f"explode({block_ids_expr}) AS block")
        .join(blocks.hint("merge"), ["zone_id", "block"])
    )
    counts = (
        explode_changed_windows(
            presence_df,
            f"greatest(slot_no - {overlap}, {block_start})",
            f"least(slot_no, {block_end})",
        )
        .groupBy("zone_id", "block", "window_start")
        .agg(
            F.expr("sum(reports) AS reports"),
            F.expr("count(DISTINCT user_id) AS users"),
        )
    )
    return explode_changed_windows(blocks, block_start, block_end).select(
        *OCCUPANCY.key
    ), counts.drop("block")


def _get_recency_cutoff(store: Store) -> Column:
    latest_ts = F.lit(store.mark(_LATEST_REPORT)).cast("timestamp_ntz")
    return latest_ts - times.minutes(store.mark(_RECENT_MINUTES))


def _update_live_counts(store: Store, zones: DataFrame) -> None:
    zone_ids = materialize(zones.select("zone_id").distinct())
    recent_ts = F.when(F.col("ts") >= _get_recency_cutoff(store), F.col("ts"))
    counts = materialize(
        store.lookup(ZONE_VISITORS, zone_ids)
        .groupBy("zone_id")
        .agg(
            F.expr("count(*) AS live_count"),
            F.count(recent_ts).alias("recent_count"),
            F.expr("max(ts) AS last_ts"),
            F.min(recent_ts).alias("oldest_ts"),
        )
    )
    store.together(
        lambda: store.merge(LIVE_COUNTS, counts, outdated=zone_ids),
        lambda: store.merge(
            RECENT_ZONES, counts.filter("recent_count > 0"), outdated=zone_ids
        ),
    )
