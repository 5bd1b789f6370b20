"""Nightly job that incrementally applies a day's uploads and map edits without a full run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions.tags import is_admin_division
from dwellmap.operators import hierarchy, map_edits
from dwellmap.operators.zones import get_zone_polygons
from dwellmap.plans import map_updates, rescoring
from dwellmap.plans.analysis import (
    HIGHEST_NAMED_ZONE,
    LAST_NAMED_ZONE,
    Run,
    analyze,
    run_scores,
)
from dwellmap.plans.report_history import archive_reports
from dwellmap.plans.score_log import write_scores
from dwellmap.plans.score_map import export_score_map
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import run_concurrently, materialize_all
from dwellmap.primitives.relational import get_max_id
from dwellmap.primitives.scratch import materialize, scratch_scope
from dwellmap.rules import RatioRules, ScoreRules, TagLists
from dwellmap.sources.saved_map import MapStore
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    POINTS,
    POLYGONS,
    REPORTS,
    SCORE_LOG,
    ZONE_EDGES,
    ZONES,
    Source,
    Table,
)

DIVISION_PAIRS = Table("division_pairs", "source bigint, target bigint")
DIVISIONS = Table(
    "divisions",
    "osm_id bigint, part_no int, name string, place string, boundary string",
    key=("osm_id",),
    sorted_by="osm_id",
)
# The app assigns no zone id above this one, so a report that references a higher id is stale.
LAST_APP_ZONE_KEY = "nightly/last-app-zone"
_LAST_DATE = "nightly/last-date"
_LAST_LOG_IDS = "nightly/last-log-ids"


def bootstrap_store(source: Source, store: Store, run: Run | None = None) -> DataFrame:
    """Run the full analysis, persist the state for incremental updates, and return the scores."""
    run = run or Run()
    zones = source.read(ZONES)
    polygons = source.read(POLYGONS)
    pairs = hierarchy.division_pairs(zones, polygons, run.ratio_rules.tags)
    divisions = polygons.filter(is_admin_division(run.ratio_rules.tags))
    with store.transaction():
        logged_scores, *_ = store.together(
            lambda: analyze(source, store, run),
            lambda: archive_reports(store, source.read(REPORTS)),
            lambda: map_updates.save_map(store, polygons, source.read(POINTS)),
            lambda: store.overwrite(DIVISION_PAIRS, pairs),
            lambda: store.overwrite(DIVISIONS, divisions),
        )
        rescoring.score_full_history(store, store.read(ZONES), run.score_rules)
        store.set_mark(LAST_APP_ZONE_KEY, store.mark(run.mark("map")))
    return logged_scores


def run_nightly_update(
    store: Store,
    uploads: DataFrame,
    map_changes: DataFrame,
    run_date: date,
    ratio_rules: RatioRules = RatioRules(),
    score_rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Incrementally update a bootstrapped store to match a full run, and return the logged scores.

    Reports, map, zones, zone edges and score log are committed atomically, and invalid uploads and
    edits are quarantined. The score map is published afterwards. The rules must match those passed
    to ``bootstrap_store``.

    The latest date can be rerun. A rerun with the same input is idempotent, so a failed job can
    simply be restarted. Additional uploads and edits are applied, and the new scores replace those
    already logged for the date. An earlier date is rejected.
    """
    last_app_zone = store.mark(LAST_APP_ZONE_KEY)
    last_date = store.mark(_LAST_DATE) or ""
    if last_app_zone is None:
        raise ValueError(f"{store.root} hasn't been set up for nightly updates")
    if str(run_date) < last_date:
        raise ValueError(f"{store.root} has already been updated for {last_date}")
    zones = store.read(ZONES)
    run = Run(run_date, ratio_rules, score_rules)
    with scratch_scope(), store.transaction():
        store.together(
            lambda: rescoring.rescore_with_uploads(store, uploads, zones, score_rules),
            lambda: _update_zones(store, map_changes, uploads, ratio_rules),
        )
        histogram = store.read(rescoring.WEIGHT_HISTOGRAM)
        new_scores = run_scores(histogram, store.read(ZONES), last_app_zone, run)
        store.together(
            lambda: _log_scores(store, new_scores, run_date),
            lambda: rescoring.rescore_from_histogram(
                store, store.read(ZONES), score_rules
            ),
        )
    publish_map(store)
    return _read_last_logged_scores(store)


def publish_map(store: Store) -> str:
    """Export the stored zones with their latest scores, and return the output directory."""
    zones = store.read(ZONES)
    with scratch_scope():
        polygons = MapStore(store).features(POLYGONS, zones)
        return export_score_map(store, zones, polygons, store.read(SCORE_LOG))


def _read_last_logged_scores(store: Store) -> DataFrame:
    last_partition = store.read(SCORE_LOG, [store.mark(_LAST_DATE)])
    return last_partition.filter(F.col("log_id").between(*store.mark(_LAST_LOG_IDS)))


def _log_scores(store: Store, new_scores: DataFrame, run_date: date) -> None:
    """Log a nightly run's scores, replacing those of an earlier run of that date if they differ."""
    if store.mark(_LAST_DATE) == str(run_date):
        old_scores = _read_last_logged_scores(store)
        row_counts = (
            new_scores.union(old_scores.select(*new_scores.columns))
            .groupBy(*new_scores.columns)
            .count()
        )
        if row_counts.filter("count = 1").isEmpty():
            return
        store.merge(
            SCORE_LOG,
            old_scores.limit(0),
            outdated=old_scores.select("log_id", "score_date"),
        )
    store.set_mark(_LAST_LOG_IDS, write_scores(store, new_scores))
    store.set_mark(_LAST_DATE, str(run_date))


def _refresh_division_pairs(
    store: Store, zones: DataFrame, edits: DataFrame, tags: TagLists
) -> DataFrame:
    """Apply map edits to the divisions and division pairs, and return the new hierarchy."""
    edited_ids = map_edits.get_edited_ids(edits, "polygon")
    upserted = map_edits.get_upserted_polygons(edits)
    store.merge(
        DIVISIONS, upserted.filter(is_admin_division(tags)), outdated=edited_ids
    )
    divisions = materialize(store.read(DIVISIONS))
    parents = hierarchy.possible_parents(zones, divisions, tags)
    boxes = spatial.with_bounds(get_zone_polygons(parents, upserted), "box")
    nearby = MapStore(store).near(POLYGONS, boxes, "box")
    old_pairs = store.read(DIVISION_PAIRS)
    pairs = map_edits.update_division_pairs(old_pairs, parents, nearby, edits, tags)
    store.overwrite(DIVISION_PAIRS, pairs)
    return hierarchy.follow_pairs(store.read(DIVISION_PAIRS), zones, divisions, tags)


def _update_zones(
    store: Store, map_changes: DataFrame, uploads: DataFrame, rules: RatioRules
) -> None:
    """Apply map changes, and recompute divisions and zone ratios only where they may be affected."""
    zones = store.read(ZONES)
    edges = store.read(ZONE_EDGES)
    applied, max_stored_id, (max_uploaded_id,) = run_concurrently(
        store.spark,
        lambda: map_updates.apply_changes(store, map_changes),
        lambda: get_max_id(zones, "zone_id"),
        uploads.selectExpr(HIGHEST_NAMED_ZONE).first,
    )
    store.set_mark(LAST_NAMED_ZONE, max(store.mark(LAST_NAMED_ZONE), max_uploaded_id))
    max_id = max(max_stored_id, store.mark(LAST_NAMED_ZONE))
    tree, affected_zones = materialize_all(
        store.spark,
        lambda: _refresh_division_pairs(store, zones, applied.edits, rules.tags),
        lambda: map_updates.find_affected_zones_in_store(store, zones, applied, rules),
    )
    all_zones = materialize(hierarchy.with_found_zones(zones, tree, max_id))

    def update_ratios() -> None:
        zones_to_update = affected_zones.unionByName(
            all_zones.filter(f"zone_id > {max_id} AND NOT is_big")
        )
        ratios = map_updates.compute_ratios_for_subset(store, zones_to_update, rules)
        store.overwrite(ZONES, hierarchy.with_ratios(all_zones, ratios))

    store.together(
        update_ratios,
        lambda: store.overwrite(
            ZONE_EDGES, hierarchy.merged_links(edges, zones, all_zones, tree)
        ),
    )
