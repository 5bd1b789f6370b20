"""The learned queries: accuracy on held-out rows, and sense on odd and empty tables."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellmap.models import calibration, false_reporters, forecast, next_zone, regions
from dwellmap.operators import movement, scores
from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.queries import jobs, maps, models, privacy, reports, reports_sql
from dwellmap.queries.scores import sampled_scores
from dwellmap.rules import ScoreRules
from dwellmap.sources.parquet import load
from dwellmap.sources.tables import APP_USERS, REPORTS, SCORE_LOG
from tests.support import (
    assert_same_rows,
    at,
    get_dataset_path,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_input_tables,
)

# The queries without fixed SQL, each with a column that must never be null.
MODEL_OUTPUT_COLUMNS = {
    models.forecast_zone_scores: "forecast",
    models.predict_building_use: "p_commercial",
    models.estimate_missing_ratios: "estimate",
    models.predict_next_zone: "predicted_zone",
    models.cluster_zone_rhythms: "distance",
    models.mobility_regions: "region_id",
    models.detect_false_reporters: "is_flagged",
    maps.outdoor_cover: "covered_area",
    maps.simplify_zone_outlines: "rings",
    reports.zone_flow_rank: "flow_rank",
    reports.user_frequent_places: "is_house",
    reports.approx_zone_visitors: "week_visitors",
    reports.approx_stay_quantiles: "p99",
    reports.approx_busy_spots: "reports",
    sampled_scores: "estimate",
    jobs.publish_score_tiles: "area",
    jobs.restore_store_version: "rows_before",
    privacy.publish_private_presence: "person_days",
}


def mean_absolute_error(predicted, actual):
    return (predicted - actual).abs().mean()


@pytest.fixture
def shared():
    return get_dataset_path("sf0.1")


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_open_queries_cope(spark, town, tmp_path, is_empty):
    folder = write_input_tables(tmp_path) if is_empty else town

    def check(query, column):
        answers = query(spark, folder).toArrow()[column]
        assert (len(answers) == 0, answers.null_count) == (is_empty, 0), query.__name__

    run_concurrently(
        spark, *(partial(check, *case) for case in MODEL_OUTPUT_COLUMNS.items())
    )


def test_the_forecast_beats_each_zones_mean(spark, shared):
    result = models.forecast_zone_scores(spark, shared).toPandas().dropna()
    earlier = f"""SELECT zone_id, avg(score) FROM score_log
        WHERE score_date < '{result.score_date.min()}' GROUP BY 1"""
    means = result.zone_id.map(dict(collect_sorted_rows(run_sql(shared, earlier))))
    assert mean_absolute_error(
        result.forecast, result.actual
    ) < 0.8 * mean_absolute_error(means, result.actual)


def test_the_forecast_never_sees_the_week_it_forecasts(spark):
    days = [date(2022, 1, 3) + timedelta(n) for n in range(35)]
    log = make_df(
        spark,
        SCORE_LOG,
        [(n, 1, 1.0 + day.weekday(), day) for n, day in enumerate(days)],
    )
    altered = log.withColumn("score", F.expr("IF(log_id >= 28, 99D, score)"))
    assert_same_rows(
        forecast.backtest(altered).drop("actual"), forecast.backtest(log).drop("actual")
    )


def test_the_next_zone_beats_the_most_frequent_destination(spark, shared):
    result = models.predict_next_zone(spark, shared).toPandas()
    usual = f"""SELECT from_zone, mode(to_zone) FROM ({reports_sql.MOVES_SQL})
        WHERE ts < '2022-03-28' GROUP BY 1"""
    naive = result.from_zone.map(dict(collect_sorted_rows(run_sql(shared, usual))))
    assert result.id.is_unique and naive.notna().all()
    assert (result.predicted_zone != result.from_zone).all()
    hits = result.predicted_zone == result.to_zone
    naive_hits = naive == result.to_zone
    assert hits.mean() > naive_hits.mean() + 0.05


def test_the_next_zone_does_not_depend_on_later_reports(spark):
    everything = load(spark, get_dataset_path("sf0.01"), REPORTS)
    earlier = everything.where("ts < TIMESTAMP_NTZ '2022-03-31 00:00:00'")
    early = next_zone.backtest(everything, movement.detect_moves(earlier))
    assert not early.isEmpty()
    assert early.exceptAll(
        next_zone.backtest(everything, movement.detect_moves(everything))
    ).isEmpty()


def test_regions_follow_planted_towns_despite_a_hub(spark):
    rng = random.Random(1)
    links = [
        (town + a, town + rng.randrange(8), 9)
        for town in (10, 20, 30)
        for a in range(8)
        for _ in range(6)
    ]
    links = [link for link in links if link[0] != link[1]] + [
        (n, 10, 1) for n in (*range(20, 28), *range(30, 38))
    ]
    found = regions.build_mobility_regions(
        make_df(spark, "source bigint, target bigint, weight bigint", links)
    )
    assert_same_rows(
        found.drop("containment"),
        [(town + n, town, 8) for town in (10, 20, 30) for n in range(8)],
    )


def test_most_real_moves_stay_within_their_region(spark):
    folder = get_dataset_path("sf0.01")
    result = collect_sorted_rows(models.mobility_regions(spark, folder))
    region = {zone_id: region_id for zone_id, region_id, *_ in result}
    ends = defaultdict(Counter)
    for source, target, moves, *_ in collect_sorted_rows(
        run_sql(folder, reports_sql.ZONE_FLOWS_SQL)
    ):
        for zone_id in (source, target):
            ends[region[zone_id]][region[source] == region[target]] += moves
    assert len(ends) > 2
    for _, region_id, _, containment in result:
        assert containment == pytest.approx(
            ends[region_id][True] / ends[region_id].total()
        )
        assert containment >= 0.7


def test_planted_false_reporters_are_flagged(spark):
    # Made-up phones: forty honest ones, then one that floods, one that jumps and one that is
    # frozen.
    rng = random.Random(2)
    phones = [(15, 1e-4)] * 40 + [(0.5, 1e-4), (15, 1.0), (15, 0.0)]
    rows = [
        (
            100 * user_id + n,
            user_id,
            at(n * minutes),
            rng.gauss(10, jitter),
            rng.gauss(50, jitter),
        )
        for user_id, (minutes, jitter) in enumerate(phones)
        for n in range(60)
    ]
    sent = make_df(
        spark,
        "id bigint, user_id bigint, ts timestamp_ntz, longitude double, latitude double",
        rows,
    )
    verdicts = false_reporters.detect_false_reporters(
        sent, make_df(spark, APP_USERS, [(40,)])
    )
    assert_same_rows(
        verdicts.where("is_flagged").select("user_id", "reason", "has_account"),
        [(40, "flood", True), (41, "jump", False), (42, "frozen", False)],
    )


def test_calibration_recovers_planted_constants(spark):
    sent = load(spark, get_dataset_path("sf0.01"), REPORTS)
    rng = random.Random(3)
    areas = make_df(
        spark,
        "zone_id bigint, outdoor_area bigint, commercial_area bigint, house_area bigint",
        [(n, *rng.sample(range(1000), 3)) for n in range(300)],
    )
    ratio = """(0.1D * outdoor_area + 0.9D * commercial_area)
        / (outdoor_area + commercial_area + house_area)"""
    planted = ScoreRules(min_reports=4, exponent=0.5, per_user=True)
    risk = scores.zone_scores(sent, areas.withColumn("ratio", F.expr(ratio)), planted)
    fits = calibration.calibrate(
        sent, areas, risk.selectExpr("zone_id", "score AS risk")
    )
    (best,), scale = (
        fits.where("is_best").collect(),
        10 / risk.agg(F.max("score")).first()[0],
    )
    assert best[:6] == pytest.approx(
        (4, 0.5, True, 0.1 * scale, 0.9 * scale, 0), abs=1e-3 * scale
    )
    assert best.held_out_error < 0.01 < best.default_error
