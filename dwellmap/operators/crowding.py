"""Concurrent occupancy of zones, computed without a self-join on stays.

Each function runs a sweep line over the start and end events of a zone's timed stays using running
aggregates, so a zone with n stays costs O(n log n) regardless of how many overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize
from dwellmap.primitives.timeline import RunningAggregate, Timeline


def compute_peak_crowding(timed_stays: DataFrame) -> DataFrame:
    """Compute each zone's number of ``stays``, ``peak`` occupancy and the time it was first reached.

    Stays are closed intervals, so stays that only share an endpoint count as concurrent.
    """
    event_counts = materialize(
        timed_stays.selectExpr(
            "zone_id", "stack(2, start_ts, true, end_ts, false) AS (ts, arrives)"
        )
        .groupBy("zone_id", "ts")
        .agg(
            F.expr("count_if(arrives) AS arrivals"),
            F.expr("count_if(NOT arrives) AS departures"),
        )
    )
    net_arrivals = RunningAggregate("sum", F.expr("arrivals - departures"))
    return (
        Timeline(event_counts, ["zone_id"], ["ts"])
        .with_running(remaining=net_arrivals)
        .rows.withColumn("present", F.expr("remaining + departures"))
        .groupBy("zone_id")
        .agg(
            F.expr("sum(arrivals) AS stays"),
            F.expr("max(present) AS peak"),
            F.expr("min_by(ts, struct(-present, ts)) AS peak_ts"),
        )
    )


def compute_stay_overlaps(timed_stays: DataFrame) -> DataFrame:
    """For each stay, count the overlapping stays in its zone and the total seconds of overlap.

    The count is the number of stays started before its end, minus those ended by its start. The
    overlap time is the increase in the zone's cumulative dwell time between its start and end. The
    stay's own contribution is then subtracted from both; stays of the same user never overlap.
    """
    intervals = timed_stays.select(
        "first_id",
        "user_id",
        "zone_id",
        times.second_index("start_ts").alias("start"),
        times.second_index("end_ts").alias("finish"),
    )
    # Departures sort first within a second, so stays that only share an endpoint don't overlap.
    events = materialize(intervals).selectExpr(
        "first_id",
        "user_id",
        "zone_id",
        "finish - start AS length",
        "int(finish > start) AS counts",
        "stack(2, start, 1, finish, -1) AS (second, step)",
    )
    timeline = Timeline(
        events, ["zone_id"], ["second", "step", "first_id"]
    ).with_running(
        begun=RunningAggregate("sum", F.expr("IF(step > 0, counts, 0)")),
        ended=RunningAggregate("sum", F.expr("IF(step < 0, counts, 0)")),
        offset=RunningAggregate(
            "sum", F.expr("CAST(step * counts * second AS DECIMAL(20, 0))")
        ),
    )
    cumulative_seconds = "CAST(second AS DECIMAL(15, 0)) * (begun - ended) - offset"
    return timeline.rows.groupBy("first_id", "user_id", "zone_id").agg(
        F.expr("sum(counts * IF(step > 0, -ended, begun - 1)) AS overlapping_stays"),
        F.expr(
            f"bigint(sum(-step * ({cumulative_seconds})) - max(length)) AS shared_seconds"
        ),
    )


def find_busiest_zone(timed_stays: DataFrame) -> int | None:
    """Return the zone with the most stays (lowest ID on ties), or None if there are no stays."""
    busiest = (
        timed_stays.groupBy("zone_id")
        .count()
        .orderBy(F.desc("count"), "zone_id")
        .first()
    )
    return None if busiest is None else busiest.zone_id


def trace_exposure_chains(
    timed_stays: DataFrame, source_zone: int | None = None, max_hops: int = 3
) -> DataFrame:
    """Trace potential exposures through overlapping stays, starting from one zone's visitors.

    Returns each user's earliest ``exposed_ts`` and minimum ``hops`` over all chronological chains
    of at most ``max_hops``. ``source_zone`` defaults to the busiest zone.
    """
    visits = materialize(
        timed_stays.select("first_id", "user_id", "zone_id", "start_ts", "end_ts")
    )
    if source_zone is None:
        source_zone = find_busiest_zone(visits)
    source_visits = visits.filter(F.col("zone_id") == F.lit(source_zone))
    exposed = _aggregate_earliest_exposures(
        source_visits.selectExpr("user_id", "start_ts AS exposed_ts", "0 AS hops")
    )
    for hop in range(1, max_hops + 1):
        exposed = materialize(exposed)
        new_exposures = _find_new_exposures(visits, exposed).withColumn(
            "hops", F.lit(hop)
        )
        exposed = _aggregate_earliest_exposures(exposed.unionByName(new_exposures))
    return exposed


def _aggregate_earliest_exposures(exposures: DataFrame) -> DataFrame:
    return exposures.groupBy("user_id").agg(
        F.expr("min(exposed_ts) AS exposed_ts"), F.expr("min(hops) AS hops")
    )


def _find_new_exposures(visits: DataFrame, exposed: DataFrame) -> DataFrame:
    """Find the earliest time in each stay, if any, at which an exposed user is in the same zone."""
    carrier_visits = (
        visits.join(exposed, "user_id")
        .filter("end_ts >= exposed_ts")
        .selectExpr(
            "zone_id",
            "greatest(start_ts, exposed_ts) AS start_ts",
            "false AS is_visitor",
            "first_id",
            "end_ts",
        )
    )
    events = union_all_by_name(
        [carrier_visits, visits.withColumn("is_visitor", F.lit(True))]
    )
    timeline = Timeline(
        events, ["zone_id"], ["start_ts", "is_visitor", "first_id"]
    ).with_running(
        risky_until=RunningAggregate("max", F.expr("IF(is_visitor, NULL, end_ts)")),
        risky_from=RunningAggregate(
            "min", F.expr("IF(is_visitor, NULL, start_ts)"), backward=True
        ),
    )
    contacts = timeline.rows.filter(
        "is_visitor AND (risky_until >= start_ts OR risky_from <= end_ts)"
    )
    first_contact_ts = "IF(risky_until >= start_ts, start_ts, risky_from)"
    return contacts.selectExpr("user_id", f"{first_contact_ts} AS exposed_ts")
