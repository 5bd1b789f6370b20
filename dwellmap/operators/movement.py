"""Movement between zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.operators.stays import filter_traceable_reports, build_user_timeline
from dwellmap.primitives import graph


def detect_moves(reports: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Find a user's consecutive reports from different zones at most ``max_gap_minutes`` apart.

    ``id`` and ``ts`` come from the report in ``to_zone``. A report with a null zone breaks the
    sequence, so no move spans it.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_zone": F.lag("zone_id").over(window),
            "left_ts": F.lag("ts").over(window),
        }

    timeline = build_user_timeline(
        filter_traceable_reports(reports).select("id", "user_id", "zone_id", "ts")
    )
    return (
        timeline.with_neighbours(1, build_lag_columns)
        .rows.filter("from_zone != zone_id")
        .filter(F.col("ts") - F.col("left_ts") <= times.minutes(max_gap_minutes))
        .withColumnRenamed("zone_id", "to_zone")
    )


def aggregate_zone_flows(moves: DataFrame) -> DataFrame:
    """Count moves and users per origin-destination pair, with its ``share`` of the origin's moves."""
    flows = moves.groupBy("from_zone", "to_zone").agg(
        F.expr("count(*) AS moves"), F.expr("count(DISTINCT user_id) AS users")
    )
    # Each window partition holds one row per destination, not one per move.
    return flows.selectExpr(
        "*", "moves / sum(moves) OVER (PARTITION BY from_zone) AS share"
    )


def build_flow_graph(moves: DataFrame) -> DataFrame:
    """Build an edge list of ``source`` and ``target`` zones, with the move count as ``weight``."""
    edges = moves.selectExpr("from_zone AS source", "to_zone AS target")
    return edges.groupBy("source", "target").agg(F.expr("count(*) AS weight"))


def flow_rank(moves: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank: the share of time a random walk over the moves spends there."""
    return graph.page_rank(build_flow_graph(moves), damping).toDF(
        "zone_id", "flow_rank"
    )
