"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from contextlib import contextmanager

import pytest

from dwellmap.functions.projection import project_reports
from dwellmap.operators import buildings, contacts, factors, open_ground, zones
from dwellmap.primitives import spatial
from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize
from dwellmap.queries import scores
from dwellmap.sources.parquet import load_tables
from dwellmap.sources.tables import POINTS, POLYGONS, REPORTS, ZONE_FACTORS, ZONES
from tests.support import block, make_df

# Disable automatic broadcast joins and lower the AQE thresholds so a test hot key counts as skewed.
LOW_MEMORY_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@contextmanager
def cramped(spark):
    original_conf = {name: spark.conf.get(name) for name in LOW_MEMORY_SETTINGS}
    try:
        for name, value in LOW_MEMORY_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, town):
    return load_tables(spark, town, REPORTS, ZONES, POLYGONS, POINTS, ZONE_FACTORS)


def test_range_and_spatial_joins_are_equi_joins_without_python_udfs(tables):
    reports_df, zones_df, polygons_df, points_df, bulletins_df = tables
    for result_df in (
        zones.find_features_within_zones(zones_df, polygons_df, polygons_df),
        buildings.count_building_pois(polygons_df, points_df),
        open_ground.find_nested_shapes(polygons_df),
        spatial.join_points_within(project_reports(reports_df), polygons_df),
        contacts.find_close_contacts(reports_df),
        factors.get_max_factors_by_cause(reports_df, bulletins_df),
    ):
        assert not re.search(
            "Cartesian|NestedLoop|Python|SinglePartition", get_executed_plan(result_df)
        )


def test_scoring_reads_four_columns_and_shuffles_the_reports_once(spark, town):
    plan = get_executed_plan(scores.zone_scores(spark, town))
    assert "struct<id:bigint,user_id:bigint,zone_id:bigint,ts:timestamp_ntz>" in plan
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_tag_filters_are_pushed_down_to_scan(tables):
    assert "PushedFilters: [Or(" in get_executed_plan(
        buildings.select_poi_points(tables[3])
    )


def test_skew_join_splits_hot_grid_cell_or_key_across_tasks(spark):
    skewed_df = materialize(
        spark.range(0, 60_000, numPartitions=6).selectExpr(
            "id", "IF(id % 9 = 0, id, 1) AS key", "key + rand(1) AS x", "rand(2) AS y"
        )
    )
    polygon_df = make_df(spark, POLYGONS, [block(1, (0, 0, 70_000, 1))]).select(
        "osm_id", "rings"
    )
    with cramped(spark):
        for result_df in (
            spatial.join_points_within(skewed_df, polygon_df),
            spatial.with_containing_polygons(skewed_df, polygon_df, "around"),
            join_totals(skewed_df, skewed_df.groupBy("key").count(), "key"),
        ):
            assert result_df.toArrow().num_rows == 60_000
            assert "skew=true" in get_executed_plan(result_df)
