"""Queries that run each batch job against a new store and summarize its output.

``store_path`` sets the store's location. By default it is an unnamed store in the shared folder.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmap.functions import geometry, times
from dwellmap.operators import map_edits, scores, upkeep
from dwellmap.plans import (
    analysis,
    maintenance,
    map_updates,
    nightly,
    report_history,
    rescoring,
    restoring,
    score_map,
    score_tiles,
)
from dwellmap.plans.analysis import Run, analyze, map_step
from dwellmap.plans.score_log import LogMode, fill_gaps, write_scores
from dwellmap.primitives.relational import get_max_id, union_all_by_name
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import DAILY_SCORES, RatioRules
from dwellmap.sources.parquet import ParquetFolder, load, load_tables
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    APP_USERS,
    MAP_CHANGES,
    POINT_TAGS,
    POINTS,
    POLYGON_TAGS,
    POLYGONS,
    REPORT_UPLOADS,
    REPORTS,
    SCORE_LOG,
    ZONE_EDGES,
    ZONES,
)

# Fixed dates keep these queries reproducible. The jobs themselves default to today in UTC.
RUN_DATE = date(2022, 4, 3)
UPDATE_DATE = date(2022, 4, 5)
FOUR_WEEK_PERIOD = date(2022, 3, 7), RUN_DATE


def analyze_run(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store_path: str | None = None,
) -> DataFrame:
    """Run the full job: refresh zones, score all stays, and append the dated scores to the log."""
    store = Store.fresh(spark, "run", store_path)
    return analyze(ParquetFolder(spark, folder), store, Run(run_date)).drop("log_id")


def analyze_run_documented(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Run the full job with plain land-use totals and a score from 0 to 10 per zone and day."""
    store = Store.fresh(spark, "daily-run", store_path)
    run = Run(
        ratio_rules=RatioRules(plain_areas=True),
        score_rules=DAILY_SCORES,
        log_mode=LogMode.UPSERT,
    )
    logged_scores = analyze(ParquetFolder(spark, folder), store, run)
    scores_with_ratios = logged_scores.join(store.read(ZONES), "zone_id")
    return scores_with_ratios.select("zone_id", "score_date", "ratio", "score")


def analyze_run_resumed(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store_path: str | None = None,
) -> DataFrame:
    """Restart a partially completed run twice and summarize each zone's links and new scores."""
    source = ParquetFolder(spark, folder)
    store = Store.fresh(spark, "resumed-run", store_path)
    run = Run(run_date)
    last_stored_id = map_step(source, store, run)
    for _ in range(2):
        store = Store(spark, store.root)
        analyze(source, store, run)
    link_counts = upkeep.count_by_zone(
        store.read(ZONE_EDGES), "parent_id", "child_links"
    )
    new_log_rows = store.read(SCORE_LOG).join(
        source.read(SCORE_LOG), "log_id", "left_anti"
    )
    score_stats = new_log_rows.groupBy("zone_id").agg(
        F.expr("count(*) AS new_scores"), F.expr("max(score) AS score")
    )
    return (
        _with_stored_ids(store.read(ZONES), last_stored_id)
        .join(link_counts, "zone_id", "left")
        .join(score_stats, "zone_id", "left")
        .fillna(0, ["child_links", "new_scores"])
        .select("stored_id", "osm_id", "ratio", "child_links", "new_scores", "score")
    )


def nightly_update(
    spark: SparkSession,
    folder: str,
    run_date: date = UPDATE_DATE,
    store_path: str | None = None,
) -> DataFrame:
    """Compare each zone after a full run and after a nightly update with uploads and map edits."""
    store = Store.fresh(spark, "nightly", store_path)
    old_scores = nightly.bootstrap_store(
        ParquetFolder(spark, folder), store, Run(RUN_DATE)
    )
    old_ratios = store.read(ZONES).selectExpr("zone_id", "ratio AS old_ratio")
    pending_inputs = load_tables(spark, folder, REPORT_UPLOADS, MAP_CHANGES)
    new_scores = nightly.run_nightly_update(store, *pending_inputs, run_date)
    link_counts = upkeep.count_by_zone(
        store.read(ZONE_EDGES), "parent_id", "child_links"
    )
    return (
        _with_stored_ids(store.read(ZONES), store.mark(nightly.LAST_APP_ZONE_KEY))
        .join(link_counts, "zone_id", "left")
        .join(old_ratios, "zone_id", "left")
        .join(old_scores.selectExpr("zone_id", "score AS old_score"), "zone_id", "left")
        .join(new_scores, "zone_id", "left")
        .fillna(0, ["child_links"])
        .select(
            *("stored_id", "osm_id", "has_children", "child_links"),
            *("old_ratio", "ratio", "old_score", "score"),
        )
    )


def restore_store_version(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Roll back a nightly update and return the reports, map features and zones that change."""
    store = Store.fresh(spark, "restored", store_path)
    nightly.bootstrap_store(ParquetFolder(spark, folder), store, Run(RUN_DATE))
    base_version = store.version
    pending_inputs = load_tables(spark, folder, REPORT_UPLOADS, MAP_CHANGES)
    nightly.run_nightly_update(store, *pending_inputs, UPDATE_DATE)
    before_restore = restoring.take_snapshot(store)
    restoring.restore_version(store, base_version)
    zones = _with_stored_ids(
        before_restore[ZONES], store.mark(nightly.LAST_APP_ZONE_KEY)
    )
    is_report = "saved_table = 'reports'"
    is_feature = "saved_table IN ('polygons', 'points')"
    return (
        restoring.diff_snapshots(before_restore, restoring.take_snapshot(store))
        .join(
            zones,
            F.expr(f"item = zone_id AND NOT ({is_report} OR {is_feature})"),
            "left",
        )
        .selectExpr(
            "saved_table",
            f"IF({is_report}, item, stored_id) AS id",
            f"IF({is_feature}, item, osm_id) AS osm_id",
            *("rows_before", "rows_after", "value_before", "value_after"),
        )
    )


def refresh_zones(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Return the zones after the map step; ``stored_id`` is null for newly discovered zones."""
    zones, polygons, points = load_tables(spark, folder, ZONES, POLYGONS, POINTS)
    refreshed_zones, discovery = analysis.refresh_zones(zones, polygons, points)
    store = Store.fresh(spark, "zones", store_path)
    store.overwrite(ZONES, refreshed_zones)
    saved_zones = _with_stored_ids(store.read(ZONES), discovery.last_stored_id)
    return saved_zones.selectExpr("stored_id", "osm_id", "* EXCEPT (stored_id, osm_id)")


def refresh_zone_links(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Return the links after the map step, identifying parent and child by stored id and OSM id."""
    zones, edges, polygons = load_tables(spark, folder, ZONES, ZONE_EDGES, POLYGONS)
    store = Store.fresh(spark, "links", store_path)
    discovery = analysis.discover_zones(zones, polygons)
    store.together(
        lambda: store.overwrite(ZONES, discovery.zones),
        lambda: store.overwrite(ZONE_EDGES, discovery.links(edges)),
    )
    id_lookup = _with_stored_ids(store.read(ZONES), discovery.last_stored_id)
    id_lookup = id_lookup.select("zone_id", "stored_id", "osm_id")
    links = store.read(ZONE_EDGES)
    for endpoint in ("parent", "child"):
        endpoint_ids = id_lookup.toDF(
            f"{endpoint}_id", f"{endpoint}_stored_id", f"{endpoint}_osm_id"
        )
        links = links.join(endpoint_ids, f"{endpoint}_id")
    is_new = F.col("edge_id") > get_max_id(edges, "edge_id")
    return links.withColumn("is_new", is_new).drop(*ZONE_EDGES.columns)


def append_score_log(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store_path: str | None = None,
) -> DataFrame:
    """Append one run's scores and return the score log."""
    return _run_and_read_log(spark, folder, run_date, [LogMode.APPEND], store_path)


def replace_score_log_day(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store_path: str | None = None,
) -> DataFrame:
    """Overwrite one date's scores twice and return the score log."""
    return _run_and_read_log(
        spark, folder, run_date, [LogMode.REPLACE_DATES] * 2, store_path
    )


def backfill_score_log(
    spark: SparkSession,
    folder: str,
    period: tuple[date, date] = FOUR_WEEK_PERIOD,
    store_path: str | None = None,
) -> DataFrame:
    """Backfill and return a period's missing log rows, each scored from reports as of its date."""
    reports, zones, score_log = load_tables(spark, folder, REPORTS, ZONES, SCORE_LOG)
    store = Store.fresh(spark, "backfill", store_path)
    store.append(SCORE_LOG, score_log)
    backfilled_rows = fill_gaps(
        store, scores.compute_scores_as_of(reports, zones, *period)
    )
    return backfilled_rows.select("zone_id", "score_date", "log_id", "score")


def archive_reports(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Archive the report history and return summary statistics for each date partition."""
    archived_reports = _create_report_store(spark, folder, store_path).read(REPORTS)
    return archived_reports.groupBy(times.date_of("ts").alias("report_date")).agg(
        F.expr("count(*) AS reports"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("count(DISTINCT zone_id) AS zones"),
        F.expr("count(longitude, latitude) AS positioned"),
        F.expr("min(id) AS min_id"),
        F.expr("max(id) AS max_id"),
    )


def ingest_report_uploads(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the uploads into the report history and return the inserted or updated reports."""
    store = _create_report_store(spark, folder, store_path)
    upserted, replaced = report_history.ingest_uploads(
        store, load(spark, folder, REPORT_UPLOADS)
    )
    return (
        store.read(REPORTS)
        .join(upserted, "id", "left_semi")
        .join(replaced.selectExpr("id", "true AS replaced"), "id", "left")
        .fillna(False, ["replaced"])
        .select("id", "user_id", "zone_id", "ts", "longitude", "latitude", "replaced")
    )


def rescore_with_uploads(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Compare each zone's score before and after incrementally applying the uploads."""
    uploads, zones = load_tables(spark, folder, REPORT_UPLOADS, ZONES)
    store = _create_report_store(spark, folder, store_path)
    rescoring.score_full_history(store, zones)
    old_scores = store.read(rescoring.ZONE_SCORES).toDF(
        "zone_id", "old_users", "old_score"
    )
    rescoring.rescore_with_uploads(store, uploads, zones)
    new_scores = store.read(rescoring.ZONE_SCORES).toDF(
        "zone_id", "new_users", "new_score"
    )
    status_expr = """CASE WHEN old_users IS NULL THEN 'added' WHEN new_users IS NULL THEN 'removed'
        WHEN old_score <=> new_score THEN 'same' ELSE 'changed' END"""
    comparison = old_scores.join(new_scores, "zone_id", "full")
    return comparison.selectExpr(
        "zone_id", "old_score", "new_score", f"{status_expr} AS status"
    )


def import_map_changes(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Import the map changes and return each one's validity, geometry size and bounding box."""
    store = Store.fresh(spark, "map-edits", store_path)
    map_updates.import_changes(store, load(spark, folder, MAP_CHANGES))
    invalid = store.read(map_updates.REJECTED_CHANGES).selectExpr(
        "change_id", "false AS valid"
    )
    valid = map_edits.compute_edit_geometry_stats(
        store.read(map_updates.MAP_EDITS)
    ).withColumn("valid", F.lit(True))
    return union_all_by_name([invalid, valid])


def merge_map_changes(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Apply the map changes and return every row of the polygon and point layers."""
    store = _create_map_store(spark, folder, store_path)
    edits = map_updates.apply_changes(store, load(spark, folder, MAP_CHANGES)).edits

    def concat_tags_sql(tags: list[str]) -> str:
        return f"""concat_ws(';', {", ".join(f"'{tag}=' || {tag}" for tag in tags)}) AS tags"""

    polygons = store.read(POLYGONS).selectExpr(
        "'polygon' AS layer",
        "osm_id",
        "part_no",
        "way_area",
        "rings[0][0].x AS x",
        "rings[0][0].y AS y",
        concat_tags_sql(POLYGON_TAGS),
    )
    points = store.read(POINTS).selectExpr(
        "'point' AS layer", "osm_id", "x", "y", concat_tags_sql(POINT_TAGS)
    )
    changed_keys = edits.selectExpr("layer", "osm_id", "true AS changed")
    features = union_all_by_name([polygons, points]).join(
        changed_keys, ["layer", "osm_id"], "left"
    )
    return features.fillna(False, ["changed"])


def rerate_changed_zones(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Compare each small zone's ratio before and after incrementally applying the map changes."""
    zones, changes = load_tables(spark, folder, ZONES, MAP_CHANGES)
    store = _create_map_store(spark, folder, store_path)
    map_updates.compute_and_save_ratios(store, zones)
    old_ratios = store.read(map_updates.ZONE_RATIOS).toDF("zone_id", "old_ratio")
    map_updates.update_ratios_for_changes(store, zones, changes)
    return old_ratios.join(
        store.read(map_updates.ZONE_RATIOS).toDF("zone_id", "new_ratio"), "zone_id"
    )


def audit_references(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Count the violations of each foreign key and save the violating rows."""
    store = Store.fresh(spark, "audit", store_path)
    return maintenance.audit_references(ParquetFolder(spark, folder), store)


def merge_duplicate_zones(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Merge duplicate zones and count the rows that reference each surviving zone."""
    store = Store.fresh(spark, "merged-zones", store_path)
    maintenance.merge_duplicate_zones(ParquetFolder(spark, folder), store)
    foreign_keys = {
        "removed": (maintenance.MERGED_ZONES, "survivor_id"),
        "reports": (REPORTS, "zone_id"),
        "users": (APP_USERS, "last_zone_id"),
        "log_rows": (SCORE_LOG, "zone_id"),
        "child_links": (ZONE_EDGES, "parent_id"),
    }
    summary = store.read(ZONES).select("zone_id", "osm_id")
    for count_column, (table, key_column) in foreign_keys.items():
        counts = upkeep.count_by_zone(store.read(table), key_column, count_column)
        summary = summary.join(counts, "zone_id", "left")
    return summary.fillna(0, list(foreign_keys))


def refresh_live_counts(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Refresh and return each zone's current user count, along with its number of new arrivals."""
    source = ParquetFolder(spark, folder)
    store = Store.fresh(spark, "live-counts", store_path)
    maintenance.refresh_live_counts(source, store)
    users_before = source.read(APP_USERS)
    users_after = store.read(APP_USERS)
    moved_users = users_after.join(
        users_before, ["user_id", "last_zone_id"], "left_anti"
    )
    arrivals = upkeep.count_by_zone(moved_users, "last_zone_id", "arrived")
    counts = (
        store.read(ZONES)
        .select("zone_id", "live_count")
        .join(arrivals, "zone_id", "left")
    )
    return counts.fillna(0, ["arrived"])


def export_score_map(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Export the GeoJSON score map and return each feature's properties, size and bounding box."""
    store = Store.fresh(spark, "score-map", store_path)
    score_map.export_score_map(
        store, *load_tables(spark, folder, ZONES, POLYGONS, SCORE_LOG)
    )
    features = score_map.read_score_map(store).selectExpr(
        "properties",
        "geometry.coordinates",
        "flatten(flatten(geometry.coordinates)) AS positions",
    )
    bounds = {
        "west": ("min", 0),
        "south": ("min", 1),
        "east": ("max", 0),
        "north": ("max", 1),
    }
    return features.selectExpr(
        "properties.*",
        "size(coordinates) AS pieces",
        "size(positions) AS positions",
        *(
            f"array_{agg}(transform(positions, p -> p[{axis}])) AS {name}"
            for name, (agg, axis) in bounds.items()
        ),
    )


def publish_score_tiles(
    spark: SparkSession,
    folder: str,
    zooms: Collection[int] = score_tiles.CITY_ZOOMS,
    store_path: str | None = None,
) -> DataFrame:
    """Publish the web map tiles and return the score and area of each zone part in them."""
    store = Store.fresh(spark, "score-tiles", store_path)
    tables = load_tables(spark, folder, ZONES, POLYGONS, SCORE_LOG)
    score_tiles.publish_score_tiles(store, *tables, zooms)
    zone_parts = store.read(score_tiles.SCORE_TILES)
    return zone_parts.selectExpr(
        "* EXCEPT (tile_no, name, rings)", f"{geometry.area('rings')} AS area"
    )


def _with_stored_ids(zones: DataFrame, last_stored_id: int) -> DataFrame:
    return zones.selectExpr(
        "*", f"IF(zone_id <= {last_stored_id}, zone_id, NULL) AS stored_id"
    )


def _run_and_read_log(
    spark: SparkSession,
    folder: str,
    run_date: date,
    writes: list[LogMode],
    store_path: str | None,
) -> DataFrame:
    reports, zones, score_log = load_tables(spark, folder, REPORTS, ZONES, SCORE_LOG)
    store = Store.fresh(spark, "score-log", store_path)
    _, dated_scores = store.together(
        lambda: store.append(SCORE_LOG, score_log),
        lambda: materialize(
            scores.with_score_date(scores.zone_scores(reports, zones), run_date)
        ),
    )
    first_new_id, _ = min(
        write_scores(store, dated_scores, mode, {str(run_date)}) for mode in writes
    )
    stored_id_expr = f"IF(log_id < {first_new_id}, log_id, NULL) AS stored_log_id"
    return store.read(SCORE_LOG).selectExpr(
        stored_id_expr, "zone_id", "log_id", "score", "score_date"
    )


def _create_report_store(
    spark: SparkSession, folder: str, store_path: str | None
) -> Store:
    store = Store.fresh(spark, "reports", store_path)
    report_history.archive_reports(store, load(spark, folder, REPORTS))
    return store


def _create_map_store(
    spark: SparkSession, folder: str, store_path: str | None
) -> Store:
    store = Store.fresh(spark, "map", store_path)
    map_updates.save_map(store, *load_tables(spark, folder, POLYGONS, POINTS))
    return store
