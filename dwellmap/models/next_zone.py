"""Predict the next zone that a user will enter.

Candidates are ranked by a weighted vote of three signals: the user's past transitions from the
current zone, the zone they just came from, and the transitions of all users from the current zone.
The user's own history quickly outweighs the other two as it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.operators.stays import build_user_timeline
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize

# Weights of the previous zone and of the global transition probabilities, where one of the user's
# own moves has weight 1.
RETURN_VOTES = 1.5
CROWD_VOTES = 1.0


def with_previous_zone(moves: DataFrame) -> DataFrame:
    """Add ``came_from``, the origin zone of the user's previous move."""
    timeline = build_user_timeline(
        materialize(moves.select("id", "user_id", "ts", "from_zone", "to_zone"))
    )
    return timeline.with_neighbours(
        1, lambda w: {"came_from": F.lag("from_zone").over(w)}
    ).rows


def predict_next_zone(training: DataFrame, departures: DataFrame) -> DataFrame:
    """Add ``predicted_zone`` to the departures whose ``from_zone`` occurs in the training data.

    ``departures`` must have ``id``, ``user_id``, ``from_zone`` and ``came_from`` columns. Only the
    user's top destination, the global top destination or the previous zone can rank first, so each
    departure has at most three candidate rows.
    """
    transition_key = ["from_zone", "choice"]
    user_counts = materialize(
        training.groupBy("user_id", "from_zone", F.expr("to_zone AS choice")).agg(
            F.expr("count(*) AS moves")
        )
    )
    global_votes = user_counts.groupBy(*transition_key).agg(
        F.expr("sum(moves) AS moves")
    )
    global_votes = global_votes.selectExpr(
        *transition_key,
        f"{CROWD_VOTES}D * moves / sum(moves) OVER (PARTITION BY from_zone) AS votes",
    )
    user_votes = user_counts.join(global_votes, transition_key).selectExpr(
        "user_id", *transition_key, "moves + votes AS votes"
    )

    queries = departures.select("id", "user_id", "from_zone", "came_from")
    return_moves = queries.filter("came_from != from_zone").withColumnRenamed(
        "came_from", "choice"
    )
    return_votes = (
        return_moves.join(user_counts, ["user_id", *transition_key], "left")
        .join(global_votes, transition_key, "left")
        .withColumn(
            "votes",
            F.expr(f"{RETURN_VOTES}D + coalesce(moves, 0) + coalesce(votes, 0)"),
        )
    )
    candidates = [
        return_votes,
        queries.join(
            _select_top_choices(user_votes, "user_id", "from_zone"),
            ["user_id", "from_zone"],
        ),
        queries.join(_select_top_choices(global_votes, "from_zone"), "from_zone"),
    ]
    top_choices = _select_top_choices(
        union_all_by_name(c.select("id", "choice", "votes") for c in candidates), "id"
    )
    eligible_departures = departures.join(global_votes, "from_zone", "left_semi")
    return eligible_departures.join(
        top_choices.selectExpr("id", "choice AS predicted_zone"), "id"
    )


def backtest(reports: DataFrame, moves: DataFrame, days: int = 7) -> DataFrame:
    """Predict the moves in the ``days`` days up to the last user report, using earlier moves."""
    last_day = (
        reports.filter("user_id IS NOT NULL").agg(F.max(times.date_of("ts"))).first()[0]
    )
    is_holdout = F.datediff(F.lit(last_day).cast("date"), times.date_of("ts")) < days
    history = with_previous_zone(moves)
    predictions = predict_next_zone(
        history.filter(~is_holdout), materialize(history.filter(is_holdout))
    )
    return predictions.select("id", "user_id", "from_zone", "to_zone", "predicted_zone")


def _select_top_choices(choices: DataFrame, *keys: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("votes"), "choice")
    )
    return choices.withColumn("place", rank).filter("place = 1").drop("place")
