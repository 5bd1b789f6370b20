"""Detect users whose reports are implausible for a real device.

Baselines are computed from per-user percentiles, so a high-volume user has the same weight as any
other. Each pair of consecutive reports is then checked for three symptoms: an abnormally short
interval (*flood*), an implausible speed (*jump*), or no GPS jitter (*frozen*).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.functions.projection import has_valid_position, project_reports
from dwellmap.operators.stays import filter_traceable_reports, build_user_timeline
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize

SYMPTOMS = ("flood", "jump", "frozen")
# Factor by which a gap or speed must deviate from its baseline to count as a symptom.
_MARGIN = 3


def detect_false_reporters(
    reports: DataFrame,
    users: DataFrame,
    min_share: float = 0.2,
    min_suspicion: float = 6.0,
) -> DataFrame:
    """Return each reporting user's symptom shares, ``suspicion`` score and flag ``reason``.

    ``suspicion`` is the number of standard deviations by which a symptom exceeds its baseline rate.
    ``is_flagged`` is true if it reaches ``min_suspicion`` for a symptom that affects at least
    ``min_share`` of the user's consecutive report pairs.
    """
    deltas = materialize(_compute_report_deltas(reports))
    baseline_gap, baseline_speed = _compute_baselines(deltas)
    conditions = {
        "flood": f"gap * {_MARGIN} < {baseline_gap}D",
        "jump": f"speed > {_MARGIN * baseline_speed}D",
        "frozen": "gap > 0 AND speed = 0",
    }
    share_exprs = (
        f"count_if({conditions[name]}) / greatest(count(gap), 1) AS {name}_share"
        for name in SYMPTOMS
    )
    profiles = materialize(
        deltas.groupBy("user_id").agg(
            F.expr("count(*) AS reports"), *map(F.expr, share_exprs)
        )
    )
    baseline_rates = profiles.selectExpr(
        *(f"avg({name}_share)" for name in SYMPTOMS)
    ).first()
    symptom_scores = [
        _score_symptom(name, rate, min_share)
        for name, rate in zip(SYMPTOMS, baseline_rates, strict=True)
    ]
    is_flagged = F.col("worst.suspicion") >= min_suspicion
    return (
        profiles.withColumn("worst", F.greatest(*symptom_scores))
        .join(users.selectExpr("user_id", "true AS has_account"), "user_id", "left")
        .select(
            *profiles.columns,
            F.expr("has_account IS TRUE AS has_account"),
            "worst.suspicion",
            is_flagged.alias("is_flagged"),
            F.when(is_flagged, F.col("worst.symptom")).alias("reason"),
        )
    )


def _compute_report_deltas(reports: DataFrame) -> DataFrame:
    """Compute the ``gap`` in seconds and the ``speed`` since each user's previous report.

    ``speed`` is null unless both reports have a valid position.
    """

    def build_delta_columns(window: WindowSpec) -> dict[str, Column]:
        gap = times.seconds_between(F.lag("ts").over(window), F.col("ts"))
        distance_metres = F.hypot(
            *(F.col(axis) - F.lag(axis).over(window) for axis in "xy")
        )
        return {"gap": gap, "speed": distance_metres / F.greatest(gap, F.lit(60))}

    traceable = filter_traceable_reports(reports)
    projected = union_all_by_name(
        [project_reports(traceable), traceable.filter(~has_valid_position())]
    )
    timeline = build_user_timeline(projected.select("id", "user_id", "ts", "x", "y"))
    return timeline.with_neighbours(1, build_delta_columns).rows.select(
        "user_id", "gap", "speed"
    )


def _compute_baselines(deltas: DataFrame) -> tuple[float, float]:
    """Return the median of the per-user median gaps and the p90 of the per-user p99 speeds."""
    per_user = deltas.groupBy("user_id").agg(
        F.expr("percentile_approx(gap, 0.5, 100) AS gap"),
        F.expr("percentile_approx(speed, 0.99, 1000) AS speed"),
    )
    baselines = per_user.selectExpr(
        "percentile_approx(gap, 0.5)", "percentile_approx(speed, 0.9)"
    )
    gap, speed = baselines.first()
    return float(gap or 0), float(speed or 0)


def _score_symptom(
    symptom: str, baseline_rate: float | None, min_share: float
) -> Column:
    rate = min(max(baseline_rate or 0, 0.01), 0.5)
    share = F.col(f"{symptom}_share")
    # Discount one anomaly so that a user with few reports isn't flagged for a single glitch.
    num_deltas = F.greatest(F.col("reports") - 1, F.lit(1))
    z_score = ((share - rate) * num_deltas - 1) / F.sqrt(num_deltas * rate * (1 - rate))
    suspicion = F.when(share >= min_share, F.greatest(z_score, F.lit(0.0))).otherwise(
        0.0
    )
    return F.struct(suspicion.alias("suspicion"), F.lit(symptom).alias("symptom"))
