"""Tests for stays and scores against hand-computed expected values."""

from datetime import date

import pytest

from dwellmap.operators import scores, stays
from dwellmap.rules import ScoreRules, VisitRules
from dwellmap.sources.tables import REPORTS, ZONES
from tests.support import assert_same_rows, at, make_df

ZONE_IDS = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "X": 6, "-": None}
RATIOS = {1: 0.4, 2: 0.3, 3: None, 4: 0.5, 5: 0.5}


def make_reports_df(spark, *tracks):
    """Build a reports DataFrame with one user per track.

    A track is a string with one zone code per report, or a (zone codes, interval in minutes)
    tuple. The interval defaults to 15 minutes.
    """
    rows = []
    for user_id, track in enumerate(tracks):
        zone_codes, interval_minutes = (track, 15) if isinstance(track, str) else track
        for n, zone_code in enumerate(zone_codes):
            rows.append(
                {
                    "id": len(rows),
                    "user_id": user_id,
                    "zone_id": ZONE_IDS[zone_code],
                    "ts": at(n * interval_minutes),
                }
            )
    return make_df(spark, REPORTS, reversed(rows))


@pytest.fixture(scope="module")
def zones(spark):
    return make_df(spark, ZONES, RATIOS.items())


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (ScoreRules(), {1: 2.13, 2: 0.66, 3: None, 5: 13.5}),
        (ScoreRules(per_user=True), {1: 2.53, 2: 0.66, 3: None, 5: 13.5}),
        (ScoreRules(cap=10), {1: 2.13, 2: 0.66, 3: None, 5: 10.0}),
        (ScoreRules(min_reports=5, exponent=1), {2: 0.3, 5: 1134.5}),
    ],
)
def test_zone_scores(spark, zones, rules, expected):
    short_visits = [
        "AAA",
        "AAA",
        "AAAABA",
        "AAABAAA",
        "BB-BB",
        ("BBBBB", 1440),
        "CCC",
        "DD---",
        "XXX",
    ]
    reports = make_reports_df(
        spark, *short_visits, *("E" * n for n in (4, 19, 84, 259, 628, 1299))
    )
    assert_same_rows(
        scores.zone_scores(reports, zones, rules).select("zone_id", "score"),
        expected.items(),
    )


def test_weights_are_deduplicated_after_rounding(spark, zones):
    zone_scores = scores.zone_scores(make_reports_df(spark, "A" * 89, "A" * 90), zones)
    assert_same_rows(zone_scores.select("users", "score"), [(2, 1.62)])


def test_only_daily_scores_split_runs_at_midnight(spark, zones):
    daily_scores = scores.zone_scores(
        make_reports_df(spark, ("AAAAAA", 240)), zones, ScoreRules(daily=True)
    )
    assert_same_rows(scores.with_score_date(daily_scores), [(1, 0.8, date(2022, 3, 7))])


def test_score_date_defaults_to_today(spark, zones):
    zone_scores = scores.zone_scores(make_reports_df(spark, "AAA"), zones)
    assert scores.with_score_date(zone_scores).first().score_date == scores.utc_today()


@pytest.mark.parametrize(
    ("min_reports", "kept"), [(1, 11), (2, 9), (3, 7), (4, 4), (5, 0)]
)
def test_stay_reports_applies_min_reports_threshold(spark, min_reports, kept):
    assert (
        stays.stay_reports(
            make_reports_df(spark, "AAAAB---AAACCB"), min_reports
        ).count()
        == kept
    )


def test_inactivity_gap_ends_timed_stay(spark):
    reports = make_reports_df(spark, ("AAA", 60), ("AAA", 60.001), ("AAA", 0))
    actual = stays.timed_stays(reports).select("user_id", "seconds")
    assert_same_rows(actual, [(0, 7200), (2, 0)])
    assert (
        stays.timed_stays(
            reports, VisitRules(min_reports=1, max_gap_minutes=30)
        ).count()
        == 7
    )


def test_score_rules_reject_invalid_min_reports():
    with pytest.raises(ValueError, match="min_reports"):
        ScoreRules(min_reports=0)
