"""Check sketches, sampling and density clustering against exact counts and brute force."""

from collections import defaultdict

import numpy as np
import pytest

from dwellmap.operators import estimates, places
from dwellmap.queries import reports, reports_sql, scores, scores_sql
from tests.support import (
    assert_same_rows,
    at,
    get_dataset_path,
    make_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["shared", "odd"])
def folder(request, town):
    return town if request.param == "odd" else get_dataset_path("sf0.01")


def test_weekly_visitors_approximate_exact_counts(spark, folder):
    exact_sql = """
        WITH seen AS (
            SELECT zone_id, ts::DATE AS day, user_id, count(*) AS reports FROM reports
            WHERE user_id IS NOT NULL GROUP BY ALL)
        SELECT a.zone_id, a.day, a.reports, count(DISTINCT user_id)
        FROM (SELECT zone_id, day, sum(reports)::BIGINT AS reports FROM seen GROUP BY ALL) a
        JOIN seen b ON a.zone_id = b.zone_id AND a.day - b.day BETWEEN 0 AND 6 GROUP BY ALL"""
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(reports.approx_zone_visitors(spark, folder))
    }
    expected = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(folder, exact_sql))
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_large_visitor_estimate_ignores_order_and_duplicates(spark):
    def estimate_visitors(users):
        reports_df = users.selectExpr(
            "id AS user_id", "1L AS zone_id", "TIMESTAMP_NTZ '2022-03-07' AS ts"
        )
        return (
            estimates.estimate_trailing_visitors(
                estimates.build_visitor_sketches(reports_df)
            )
            .first()
            .week_visitors
        )

    users = spark.range(0, 50_000, numPartitions=1)
    variants = [users, spark.range(49_999, -1, -1, numPartitions=1), users.union(users)]
    (estimate,) = {estimate_visitors(df) for df in variants}
    assert estimate == pytest.approx(50_000, rel=0.03)


def test_finds_hotspots_when_cell_count_exceeds_sketch_capacity(spark):
    cell_expr = "IF(id % 500 < 100, id % 500, id)"
    reports_df = spark.range(3_000_000).selectExpr(
        f"degrees(({cell_expr} % 2000 - 49.5) * 250 / 6378137) AS longitude",
        f"degrees(({cell_expr} DIV 2000 - 0.5) * 250 / 6378137) AS latitude",
    )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.find_hotspots(reports_df))
    }
    assert actual == pytest.approx({(x, -1): 6000 for x in range(-50, 50)}, abs=300)


def test_hotspot_threshold_applies_across_all_partitions(spark):
    # Cells 0 and 1 exceed the threshold only in the first partition; only cell 0 does so globally.
    cell_expr = (
        "CASE WHEN id < 500 OR id % 150 = 0 THEN 0 WHEN id < 1200 THEN 1 ELSE id END"
    )
    reports_df = spark.range(0, 100_000, numPartitions=10).selectExpr(
        f"degrees(({cell_expr} % 2000 + 0.5) * 250 / 6378137) AS longitude",
        f"degrees(({cell_expr} DIV 2000 + 0.5) * 250 / 6378137) AS latitude",
    )
    actual = collect_sorted_rows(estimates.find_hotspots(reports_df, min_share=0.01))
    assert actual == [(0, 0, pytest.approx(1163, abs=100))]


def test_stay_quantiles_are_within_rank_error_bound(spark, folder):
    exact_sql = f"""SELECT zone_id, list(seconds ORDER BY seconds)
        FROM ({reports_sql.TIMED_STAYS_SQL}) GROUP BY ROLLUP (zone_id)"""
    durations_by_zone = dict(collect_sorted_rows(run_sql(folder, exact_sql)))
    actual = collect_sorted_rows(reports.approx_stay_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        zone: len(durations) for zone, durations in durations_by_zone.items()
    }
    for zone_id, count, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                n + 1
                for n, duration in enumerate(durations_by_zone[zone_id])
                if duration == value
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_hotspots_approximate_exact_counts(spark, folder):
    exact_sql = f"""SELECT floor(x / 250)::BIGINT, floor(y / 250)::BIGINT, count(*)
        FROM ({reports_sql.POSITIONS_SQL}) GROUP BY ALL"""
    counts = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(folder, exact_sql))
    }
    total = sum(counts.values())
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(reports.approx_busy_spots(spark, folder))
    }
    assert {
        cell for cell, count in counts.items() if count >= 0.001 * total
    } <= actual.keys()
    assert all(counts[cell] >= 0.0008 * total for cell in actual)
    assert actual == pytest.approx(
        {cell: counts[cell] for cell in actual}, abs=0.0002 * total
    )


def test_sampled_scores_are_deterministic_and_approximate_exact_scores(spark):
    folder = get_dataset_path("sf0.01")
    exact_sql = f"""
        SELECT zone_id, count(user_id), ratio * coalesce(sum(weight), 0),
            ratio * sqrt(coalesce(sum(weight * weight), 0))
        FROM zones
        LEFT JOIN (FROM ({scores_sql.STAY_WEIGHTS_SQL}) WHERE user_id IS NOT NULL) USING (zone_id)
        WHERE ratio IS NOT NULL GROUP BY zone_id, ratio"""
    exact_stats = {
        row[0]: row[1:] for row in collect_sorted_rows(run_sql(folder, exact_sql))
    }
    sample = collect_sorted_rows(scores.sampled_scores(spark, folder))
    assert_same_rows(scores.sampled_scores(spark, folder), sample)
    assert (
        0.02
        <= sum(row[1] for row in sample) / sum(row[0] for row in exact_stats.values())
        <= 0.25
    )
    assert all(
        abs(estimate - exact_stats[zone][1]) <= 15 * exact_stats[zone][2]
        for zone, _, estimate in sample
    )
    full_sample = scores.sampled_scores(spark, folder, share=1.0)
    assert_same_rows(
        full_sample, [(zone, *stats[:2]) for zone, stats in exact_stats.items()]
    )


def brute_force_places(user_id, sightings):
    ids, xs, ys, is_night = map(np.array, zip(*sightings))
    adjacency = np.hypot(xs[:, None] - xs, ys[:, None] - ys) <= 25
    unassigned_core = adjacency.sum(axis=1) >= 4
    clusters = []
    while unassigned_core.any():
        members = np.arange(len(ids)) == unassigned_core.argmax()
        while (
            (expanded := adjacency[members].any(axis=0) & unassigned_core) != members
        ).any():
            members = expanded
        unassigned_core &= ~members
        centroid = xs[members].mean(), ys[members].mean()
        stats = ids[members].min(), members.sum(), *centroid, is_night[members].sum()
        clusters.append([stat.item() for stat in stats])
    home = min(
        (place for place in clusters if place[4]),
        key=lambda place: (-place[4], place[0]),
        default=None,
    )
    return [(place[0], user_id, *place[1:], place is home) for place in clusters]


def test_frequent_places_match_brute_force(spark, folder):
    positions_sql = f"""SELECT user_id, id, x, y, hour(ts) NOT BETWEEN 6 AND 21
        FROM ({reports_sql.POSITIONS_SQL}) WHERE user_id IS NOT NULL AND ts IS NOT NULL"""
    sightings_by_user = defaultdict(list)
    for user_id, *sighting in collect_sorted_rows(run_sql(folder, positions_sql)):
        sightings_by_user[user_id].append(sighting)
    expected = [
        place
        for entry in sightings_by_user.items()
        for place in brute_force_places(*entry)
    ]
    assert_same_rows(reports.user_frequent_places(spark, folder), expected)


def test_frequent_places_match_brute_force_near_connectivity_threshold(spark):
    rng = np.random.default_rng(3)
    centres = rng.uniform(-450, 450, (1500, 2))
    points = np.repeat(centres, rng.integers(1, 4, len(centres)), axis=0)
    points += rng.normal(0, 2, points.shape)
    lon_lat = np.degrees(
        [points[:, 0] / 6378137, np.arctan(np.sinh(points[:, 1] / 6378137))]
    ).T
    rows = [(n, 1, at(0), *position) for n, position in enumerate(lon_lat.tolist())]
    reports_df = make_df(
        spark,
        "id bigint, user_id bigint, ts timestamp_ntz, longitude double, latitude double",
        rows,
    )
    expected = brute_force_places(
        1, [(n, x, y, False) for n, (x, y) in enumerate(points)]
    )
    actual = places.find_frequent_places(reports_df).select(
        "place_id", "user_id", "reports"
    )
    assert_same_rows(actual, [place[:3] for place in expected])
