"""Compare every deterministic query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dwellmap.queries import (
    jobs,
    jobs_sql,
    maps,
    maps_sql,
    privacy,
    privacy_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)
from tests.odd_town import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    run_sql,
    force_small_slices,
    write_input_tables,
)

REFERENCE_SQL = {
    scores.zone_scores: scores_sql.ZONE_SCORES_SQL,
    scores.zone_scores_per_user: scores_sql.ZONE_SCORES_PER_USER_SQL,
    scores.daily_zone_scores: scores_sql.DAILY_ZONE_SCORES_SQL,
    scores.stay_weights: scores_sql.STAY_WEIGHTS_SQL,
    scores.zone_weight_tally: scores_sql.ZONE_WEIGHT_COUNTS_SQL,
    scores.score_parameter_sweep: scores_sql.SCORE_PARAMETER_SWEEP_SQL,
    scores.scores_without_home: scores_sql.SCORES_WITHOUT_HOME_SQL,
    scores.scores_without_false_reporters: scores_sql.SCORES_WITHOUT_FALSE_REPORTERS_SQL,
    scores.scores_with_factors: scores_sql.SCORES_WITH_FACTORS_SQL,
    scores.scores_by_position: scores_sql.SCORES_BY_POSITION_SQL,
    scores.rolled_up_scores: scores_sql.ROLLED_UP_SCORES_SQL,
    scores.score_trends: scores_sql.SCORE_TRENDS_SQL,
    scores.high_score_spells: scores_sql.HIGH_SCORE_SPELLS_SQL,
    scores.top_zones_per_parent: scores_sql.TOP_ZONES_PER_PARENT_SQL,
    scores.user_daily_exposure: scores_sql.USER_DAILY_EXPOSURE_SQL,
    scores.hot_spot_clusters: scores_sql.HOT_SPOT_CLUSTERS_SQL,
    reports.report_neighbours: reports_sql.REPORT_NEIGHBOURS_SQL,
    reports.stay_reports: reports_sql.STAY_REPORTS_SQL,
    reports.resample_report_tracks: reports_sql.RESAMPLED_TRACKS_SQL,
    reports.timed_stays: reports_sql.TIMED_STAYS_SQL,
    reports.user_home_zones: reports_sql.USER_HOME_ZONES_SQL,
    reports.zone_week_profile: reports_sql.ZONE_WEEK_PROFILE_SQL,
    reports.reporting_quality: reports_sql.REPORTING_QUALITY_SQL,
    reports.zone_flows: reports_sql.ZONE_FLOWS_SQL,
    reports.peak_crowding: reports_sql.PEAK_CROWDING_SQL,
    reports.detect_gatherings: reports_sql.GATHERINGS_SQL,
    reports.stay_overlaps: reports_sql.STAY_OVERLAPS_SQL,
    reports.exposure_chains: reports_sql.EXPOSURE_CHAINS_SQL,
    reports.close_contacts: reports_sql.CLOSE_CONTACTS_SQL,
    reports.contact_groups: reports_sql.CONTACT_GROUPS_SQL,
    maps.polygon_classes: maps_sql.POLYGON_CLASSES_SQL,
    maps.zone_geometries: maps_sql.ZONE_GEOMETRIES_SQL,
    maps.polygons_within_zones: maps_sql.POLYGONS_WITHIN_ZONES_SQL,
    maps.building_points: maps_sql.BUILDING_POINTS_SQL,
    maps.building_poi_counts: maps_sql.BUILDING_POI_COUNTS_SQL,
    maps.classify_buildings: maps_sql.CLASSIFY_BUILDINGS_SQL,
    maps.indoor_areas: maps_sql.INDOOR_AREAS_SQL,
    maps.nested_outdoor_features: maps_sql.NESTED_OUTDOOR_FEATURES_SQL,
    maps.nested_outdoor_pairs: maps_sql.NESTED_OUTDOOR_PAIRS_SQL,
    maps.outermost_outdoor_features: maps_sql.OUTERMOST_OUTDOOR_FEATURES_SQL,
    maps.outdoor_areas: maps_sql.OUTDOOR_AREAS_SQL,
    maps.zone_ratios: maps_sql.ZONE_RATIOS_SQL,
    maps.zone_ratios_plain: maps_sql.ZONE_RATIOS_PLAIN_SQL,
    maps.zone_ratios_custom_tags: maps_sql.ZONE_RATIOS_CUSTOM_TAGS_SQL,
    maps.unrated_zones: maps_sql.UNRATED_ZONES_SQL,
    maps.zone_hierarchy: maps_sql.ZONE_HIERARCHY_SQL,
    maps.zone_link_closure: maps_sql.ZONE_LINK_CLOSURE_SQL,
    maps.zone_adjacency: maps_sql.ZONE_ADJACENCY_SQL,
    maps.audit_polygon_areas: maps_sql.AUDIT_POLYGON_AREAS_SQL,
    maps.overlapping_outdoor_pairs: maps_sql.OVERLAPPING_OUTDOOR_PAIRS_SQL,
    maps.locate_reports: maps_sql.LOCATE_REPORTS_SQL,
    maps.stay_surroundings: maps_sql.STAY_SURROUNDINGS_SQL,
    maps.busiest_buildings: maps_sql.BUSIEST_BUILDINGS_SQL,
    maps.nearest_safer_venues: maps_sql.NEAREST_SAFER_VENUES_SQL,
    jobs.analyze_run: jobs_sql.RUN_SCORES_SQL,
    jobs.analyze_run_documented: jobs_sql.DAILY_RUN_SCORES_SQL,
    jobs.analyze_run_resumed: jobs_sql.ZONES_AFTER_RUN_SQL,
    jobs.nightly_update: jobs_sql.ZONES_BEFORE_AFTER_UPDATE_SQL,
    jobs.refresh_zones: jobs_sql.REFRESHED_ZONES_SQL,
    jobs.refresh_zone_links: jobs_sql.REFRESHED_LINKS_SQL,
    jobs.append_score_log: jobs_sql.APPENDED_LOG_SQL,
    jobs.replace_score_log_day: jobs_sql.LOG_WITH_REPLACED_DAY_SQL,
    jobs.backfill_score_log: scores_sql.BACKFILLED_SCORES_SQL,
    jobs.archive_reports: jobs_sql.REPORTS_PER_DAY_SQL,
    jobs.ingest_report_uploads: jobs_sql.INGESTED_REPORTS_SQL,
    jobs.rescore_with_uploads: jobs_sql.SCORES_BEFORE_AFTER_UPLOADS_SQL,
    jobs.import_map_changes: jobs_sql.CHANGE_GEOMETRY_STATS_SQL,
    jobs.merge_map_changes: jobs_sql.MERGED_MAP_SQL,
    jobs.rerate_changed_zones: jobs_sql.RATIOS_BEFORE_AFTER_CHANGES_SQL,
    jobs.audit_references: jobs_sql.FOREIGN_KEY_VIOLATIONS_SQL,
    jobs.merge_duplicate_zones: jobs_sql.SURVIVING_ZONES_SQL,
    jobs.refresh_live_counts: jobs_sql.LIVE_COUNTS_SQL,
    jobs.export_score_map: jobs_sql.SCORE_MAP_SQL,
    privacy.erase_users: privacy_sql.ERASURE_ROW_COUNTS_SQL,
    privacy.expire_old_reports: privacy_sql.ZONES_AFTER_EXPIRY_SQL,
    streams.stream_upload_ingest: jobs_sql.LATEST_UPLOADS_SQL,
    streams.stream_zone_scores: scores_sql.ZONE_SCORES_WITH_USERS_SQL,
    streams.stream_daily_scores: scores_sql.DAILY_ZONE_SCORES_SQL,
    streams.stream_timed_stays: streams_sql.VISITS_SQL,
    streams.stream_live_counts: streams_sql.USERS_PER_ZONE_SQL,
    streams.stream_zone_occupancy: streams_sql.ZONE_OCCUPANCY_SQL,
    streams.stream_entry_alerts: streams_sql.ENTRY_ALERTS_SQL,
    streams.stream_report_factors: streams_sql.REPORT_FACTORS_SQL,
    streams.stream_building_counts: streams_sql.EDITED_BUILDING_COUNTS_SQL,
}
# Generated IDs are implementation-defined; the job tests check that they are new and unique.
GENERATED_ID_COLUMNS = {
    jobs.refresh_zones: ["zone_id"],
    jobs.append_score_log: ["log_id"],
    jobs.replace_score_log_day: ["log_id"],
    jobs.backfill_score_log: ["log_id"],
}


@pytest.fixture(scope="module", params=["shared", "odd", "empty"])
def folder(request, spark, tmp_path_factory):
    """Yield the path to each dataset: shared, edge-case (with hot keys sliced) and empty."""
    if request.param == "shared":
        yield get_dataset_path("sf0.01")
    elif request.param == "odd":
        with force_small_slices(spark):
            yield write_input_tables(
                tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
            )
    else:
        yield write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(query):
        return query(spark, folder).drop(*GENERATED_ID_COLUMNS.get(query, [])).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in module_tests
    )
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folder, query):
    actual = results[query].result()
    expected = run_sql(folder, REFERENCE_SQL[query])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
