"""Forecast zone scores as an exponentially weighted level times weekday seasonality.

The level and seasonal factors are fitted per zone using grouped aggregations. The level's half-life
is shared by all zones and is selected by validating several candidates on the last observed week.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators.score_history import get_daily_scores
from dwellmap.operators.scores import utc_today
from dwellmap.primitives.scratch import materialize

# Candidate half-lives in days. The default applies when the log is too short to compare them.
HALF_LIVES = (1.0, 2.0, 4.0, 8.0, 32.0)
DEFAULT_HALF_LIFE = 2.0
# Prior weight, in weeks, that shrinks each zone's weekday factors towards the global ones.
_PRIOR_WEEKS = 3


def forecast_scores(history: DataFrame, first_day: date, days: int = 7) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day`` for each zone with earlier scores."""
    observed = history.filter(F.col("score_date") < str(first_day))
    validation_forecasts = _forecast_by_half_life(
        observed, first_day - timedelta(days), days, HALF_LIVES
    )
    errors = (
        validation_forecasts.join(observed, ["zone_id", "score_date"])
        .groupBy("half_life")
        .agg(F.expr("avg(abs(forecast - score)) AS error"))
    )
    best = errors.orderBy("error", "half_life").first()
    half_life = DEFAULT_HALF_LIFE if best is None else best.half_life
    return _forecast_by_half_life(observed, first_day, days, [half_life]).drop(
        "half_life"
    )


def backtest(score_log: DataFrame, days: int = 7) -> DataFrame:
    """Forecast the log's last ``days`` days from earlier data and join the ``actual`` scores."""
    history = materialize(get_daily_scores(score_log))
    last_day = history.agg(F.max("score_date")).first()[0] or utc_today()
    return (
        forecast_scores(history, last_day - timedelta(days - 1), days)
        .join(history, ["zone_id", "score_date"], "left")
        .selectExpr("zone_id", "score_date", "score AS actual", "forecast")
    )


def _forecast_by_half_life(
    history: DataFrame, first_day: date, days: int, half_lives: Sequence[float]
) -> DataFrame:
    """Return a forecast per zone, day and ``half_life``, fitted on data before ``first_day``."""
    training = history.filter(F.col("score_date") < str(first_day)).selectExpr(
        "zone_id",
        "score",
        "weekday(score_date) AS weekday",
        "datediff(max(score_date) OVER (PARTITION BY zone_id), score_date) AS age",
        "try_divide(abs(score), avg(abs(score)) OVER (PARTITION BY zone_id)) AS relative",
    )
    global_factors = dict(training.groupBy("weekday").avg("relative").collect())
    factors_sql = ", ".join(f"""(sum(IF(weekday = {day}, coalesce(relative, 1), 0))
            + {_PRIOR_WEEKS * (global_factors.get(day) or 1)}D)
        / (count_if(weekday = {day}) + {_PRIOR_WEEKS})""" for day in range(7))
    seasonality = training.groupBy("zone_id").agg(
        F.expr(f"array({factors_sql}) AS pattern")
    )
    weight_sql = "pow(0.5D, age / half_life)"
    horizon_sql = (
        f"sequence(DATE '{first_day}', DATE '{first_day + timedelta(days - 1)}')"
    )
    return (
        training.join(seasonality, "zone_id")
        .withColumn("half_life", F.explode(F.lit(list(half_lives))))
        .groupBy("zone_id", "half_life", "pattern")
        .agg(
            F.expr(
                f"sum({weight_sql} * score) / sum({weight_sql} * pattern[weekday]) AS level"
            )
        )
        .withColumn("score_date", F.expr(f"explode({horizon_sql})"))
        .selectExpr(
            "zone_id",
            "half_life",
            "score_date",
            "greatest(level * pattern[weekday(score_date)], 0D) AS forecast",
        )
    )
