import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwellmap.primitives.timeline import RunningAggregate, Timeline
from tests.support import assert_same_rows, make_df, force_small_slices


@pytest.fixture
def whole_key(spark):
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(
    scope="module", params=[24, 600], ids=["slices_of_a_few_rows", "long_slices"]
)
def events(request):
    """Generate events with two hot keys (one null) and many duplicate or null timestamps."""
    rng = random.Random(request.param)
    return [
        (
            rng.choice([None, None, 7, 7, n]),
            rng.choice([None, 5, 5, n]),
            n,
            rng.choice([1, 1, 1, 2, None]),
        )
        for n in range(request.param)
    ]


@pytest.fixture(scope="module")
def rows(spark, events):
    return make_df(spark, "key int, time int, id int, value int", events)


@pytest.fixture(scope="module")
def timeline(spark, rows):
    with force_small_slices(spark):
        sliced_timeline = Timeline(rows, ["key"], ["time", "id"])
    assert sliced_timeline.is_sliced
    return sliced_timeline


def test_lag_and_lead_span_slice_boundaries(timeline, rows, whole_key):
    def build_lag_columns(window):
        return {
            f"at_{offset + 3}": F.lag("id", offset).over(window)
            for offset in range(-3, 4)
        }

    assert_same_rows(
        timeline.with_neighbours(3, build_lag_columns).rows,
        rows.withColumns(build_lag_columns(whole_key)),
    )


def test_running_aggregates_span_slice_boundaries(timeline, rows, whole_key):
    aggregated = timeline.with_running(
        total=RunningAggregate("sum", "value"),
        top=RunningAggregate("max", "id"),
        low=RunningAggregate("min", "id", backward=True),
    )
    following_window = whole_key.rowsBetween(0, Window.unboundedFollowing)
    assert_same_rows(
        aggregated.rows,
        rows.select(
            "*",
            F.sum("value").over(whole_key),
            F.max("id").over(whole_key),
            F.min("id").over(following_window),
        ),
    )


def test_runs_are_merged_across_slice_boundaries(timeline, events):
    runs = timeline.runs(
        lambda window: F.col("value").eqNullSafe(F.lag("value").over(window)),
        {"value": F.max("value")},
    )
    sorted_events = sorted(
        events, key=lambda row: [-1 if value is None else value for value in row[:3]]
    )
    assert_same_rows(
        runs,
        [next(run) for _, run in groupby(sorted_events, lambda row: (row[0], row[3]))],
    )


def test_hot_key_is_sliced_even_with_identical_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 1000) AS key", "0 AS time", "id"
    )
    timeline = Timeline(df, ["key"], ["time", "id"])
    ranked_df = timeline.with_neighbours(
        1, lambda window: {"place": F.row_number().over(window)}
    ).rows
    assert ranked_df.agg(F.max("place")).first()[0] < 40_000


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(100_000).selectExpr("id % 100 AS key", "id")
    assert not Timeline(df, ["key"], ["id"]).is_sliced
