"""Resampling of each user's reports to the fixed interval that stay detection assumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.functions.projection import has_valid_position
from dwellmap.operators.stays import filter_traceable_reports


def resample_tracks(
    reports: DataFrame, slot_minutes: int = 15, max_gap_minutes: int = 60
) -> DataFrame:
    """Resample reports to one row per user and clock-aligned time slot, filling short gaps.

    Each slot takes the zone of its last report and its last valid position, which downsamples
    bursts and removes duplicates. A gap is filled if the surrounding slots start at most
    ``max_gap_minutes`` apart. Filled slots get a linearly interpolated position, and a zone only
    if both surrounding slots have the same one.

    Reports are aggregated to slots before the shuffle, which limits skew: even a high-volume user
    contributes at most one row per slot to the window function.
    """
    slot_seconds = 60 * slot_minutes
    position = F.when(
        has_valid_position(), F.struct("ts", "id", "longitude", "latitude")
    )
    observed_slots = (
        filter_traceable_reports(reports)
        .groupBy("user_id", times.period_index("ts", slot_seconds).alias("slot"))
        .agg(
            F.expr("max(struct(ts, id, zone_id)).zone_id AS zone_id"),
            F.max(position).alias("position"),
            F.expr("count(*) AS reports"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_short_gap = f"(next.slot - slot) * {slot_minutes} <= {max_gap_minutes}"
    filled_slots = (
        observed_slots.withColumn(
            "next", F.lead(F.struct("slot", "zone_id", "position")).over(user_window)
        )
        .withColumn("steps", F.expr(f"IF({is_short_gap}, int(next.slot - slot), 1)"))
        .withColumn("step", F.expr("explode(sequence(0, steps - 1))"))
    )
    return filled_slots.select(
        "user_id",
        times.period_start(F.col("slot") + F.col("step"), slot_seconds).alias(
            "slot_ts"
        ),
        F.expr("IF(step = 0 OR zone_id = next.zone_id, zone_id, NULL) AS zone_id"),
        *map(_interpolate_axis, ("longitude", "latitude")),
        F.expr("IF(step = 0, reports, 0) AS reports"),
    )


def _interpolate_axis(axis: str) -> Column:
    interpolation_sql = (
        f"(position.{axis} * (steps - step) + next.position.{axis} * step) / steps"
    )
    return F.expr(
        f"IF(step = 0, position.{axis}, CAST({interpolation_sql} AS DECIMAL(10, 7))) AS {axis}"
    )
