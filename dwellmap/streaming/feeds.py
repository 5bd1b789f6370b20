"""Streaming jobs for phone uploads, external factor bulletins and map edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellmap.functions.tags import is_building
from dwellmap.operators import buildings, factors, map_edits, uploads
from dwellmap.plans import map_updates
from dwellmap.plans.report_history import REJECTED_UPLOADS
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.relational import union_all_by_name, anti_join_null_safe
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import TagLists
from dwellmap.sources.saved_map import MapStore
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    POINTS,
    POLYGONS,
    ZONE_FACTORS,
    Table,
    partition_by_date,
)
from dwellmap.streaming.runner import get_earliest_date, build_store_writer

# The body is stored with each report as a tie-breaker against versions that arrive later.
CURRENT_REPORTS = Table(
    "current_reports",
    """id bigint, user_id bigint, zone_id bigint, ts timestamp_ntz, longitude decimal(10,7),
    latitude decimal(10,7), received_at timestamp_ntz, body string""",
    key=("id",),
    sorted_by="id",
)
SEEN_REPORTS = Table(
    "seen_reports",
    "id bigint, zone_id bigint, ts timestamp_ntz",
    partition_by_date("day", "ts"),
)
SEEN_BULLETINS = Table(
    "seen_bulletins", ZONE_FACTORS.ddl, partition_by_date("last_day", "valid_to")
)
REPORT_FACTORS = Table(
    "report_factors",
    "id bigint, cause string, zone_id bigint, ts timestamp_ntz, factor double",
    partition_by_date("day", "ts"),
    key=("id", "cause", "ts"),
)
BUILDING_COUNTS = Table(
    "building_counts",
    "osm_id bigint, part_no int, building string, poi_count bigint",
    key=("osm_id",),
    sorted_by="osm_id",
)


def keep_current_reports(store: Store, raw_uploads: DataFrame) -> DataStreamWriter:
    """Upsert the latest valid versions into ``CURRENT_REPORTS`` and quarantine invalid uploads."""

    def upsert(valid_df: DataFrame) -> None:
        ids = valid_df.select("id")
        existing_df = store.lookup(CURRENT_REPORTS, ids)
        store.merge(
            CURRENT_REPORTS,
            uploads.get_latest_versions(union_all_by_name([valid_df, existing_df])),
            ids,
        )

    def process_batch(validated_df: DataFrame) -> None:
        store.together(
            lambda: store.add_missing(
                REJECTED_UPLOADS, uploads.get_invalid_uploads(validated_df)
            ),
            lambda: upsert(uploads.get_valid_uploads(validated_df)),
        )

    return build_store_writer(
        uploads.validate_uploads(raw_uploads), store, process_batch
    )


def keep_report_factors(
    store: Store, reports: DataFrame, bulletins: DataFrame
) -> DataStreamWriter:
    """Maintain ``REPORT_FACTORS`` regardless of the arrival order of reports and bulletins.

    Each batch joins its new bulletins to the stored reports in their date range, and its new
    reports to the bulletins that had not expired before the batch's earliest report date.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_reports = SEEN_REPORTS.conform(batch_df.filter("id IS NOT NULL"))
        new_bulletins = ZONE_FACTORS.conform(batch_df.filter("id IS NULL"))
        active_bulletins = store.read_since(
            SEEN_BULLETINS, get_earliest_date(new_reports, "ts")
        )
        existing_reports = store.read(
            SEEN_REPORTS,
            _filter_days_in_bulletin_range(
                store.partitions(SEEN_REPORTS), new_bulletins
            ),
        )
        matches_df = factors.get_max_factors_by_cause(
            new_reports, active_bulletins.union(new_bulletins)
        ).union(factors.get_max_factors_by_cause(existing_reports, new_bulletins))
        store.together(
            lambda: store.append(SEEN_REPORTS, new_reports),
            lambda: store.append(SEEN_BULLETINS, new_bulletins),
            lambda: upsert_max_factors(materialize(matches_df)),
        )
        store.compact(SEEN_REPORTS)
        store.compact(SEEN_BULLETINS)

    def upsert_max_factors(matches_df: DataFrame) -> None:
        existing_df = store.read(
            REPORT_FACTORS, store.partitions_of(REPORT_FACTORS, matches_df)
        )
        upserts_df = (
            union_all_by_name(
                [matches_df, existing_df.withColumnRenamed("factor", "saved_factor")]
            )
            .groupBy(*REPORT_FACTORS.key, "zone_id")
            .agg(
                F.expr("max(factor) AS factor"),
                F.expr("max(saved_factor) AS saved_factor"),
            )
            .filter("factor IS NOT NULL AND (factor <= saved_factor) IS NOT TRUE")
        )
        store.merge(REPORT_FACTORS, upserts_df, outdated=matches_df.limit(0))

    valid_reports = SEEN_REPORTS.conform(reports).filter(
        "zone_id IS NOT NULL AND ts IS NOT NULL"
    )
    return build_store_writer(
        union_all_by_name([valid_reports, factors.filter_valid_bulletins(bulletins)]),
        store,
        process_batch,
    )


def keep_building_counts(
    store: Store,
    changes: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    tags: TagLists = TagLists(),
) -> DataStreamWriter:
    """Maintain the stored map and ``BUILDING_COUNTS``, seeding a new store from the given map."""
    if not store.has(BUILDING_COUNTS):
        store.together(
            lambda: map_updates.save_map(store, polygons, points),
            lambda: store.overwrite(
                BUILDING_COUNTS, buildings.count_building_pois(polygons, points, tags)
            ),
        )

    def process_batch(batch_df: DataFrame) -> None:
        applied = map_updates.apply_changes(store, batch_df)
        edits = applied.edits
        old_points = materialize(applied.old_points)
        upserted_buildings = map_edits.get_upserted_polygons(edits).filter(
            is_building()
        )
        map_store = MapStore(store)
        poi_bounds = map_edits.get_edited_poi_bounds(old_points, edits, tags)
        nearby_buildings, nearby_points = materialize_all(
            store.spark,
            lambda: map_store.near(POLYGONS, poi_bounds, "box").filter(is_building()),
            lambda: map_store.near(
                POINTS, spatial.with_bounds(upserted_buildings, "box"), "box"
            ),
        )
        deltas_df = materialize(
            map_edits.poi_count_changes(
                nearby_buildings, old_points, nearby_points, edits, tags
            )
        )
        edited_ids = map_edits.get_edited_ids(edits, "polygon")
        delta_ids = deltas_df.select("osm_id")
        base_counts = anti_join_null_safe(
            store.lookup(BUILDING_COUNTS, delta_ids), edited_ids
        )
        counts = (
            union_all_by_name([base_counts, upserted_buildings])
            .join(deltas_df, ["osm_id", "part_no"], "left")
            .withColumn(
                "poi_count", F.expr("coalesce(poi_count, 0) + coalesce(gain, 0)")
            )
        )
        store.merge(BUILDING_COUNTS, counts, outdated=edited_ids.union(delta_ids))

    return build_store_writer(changes, store, process_batch)


def _filter_days_in_bulletin_range(days: set[str], bulletins: DataFrame) -> set[str]:
    """Return the ISO dates in ``days`` that fall within the bulletins' overall date range."""
    if not days:
        return days
    start_expr = "date(valid_from)"
    end_expr = "coalesce(date(valid_to), DATE '9999-12-31')"
    min_date, max_date = bulletins.selectExpr(
        f"string(min({start_expr}))", f"string(max({end_expr}))"
    ).first()
    return {day for day in days if min_date is not None and min_date <= day <= max_date}
