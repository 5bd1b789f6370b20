"""Publish differentially private person-days per zone and date for external consumers.

Each user-day sums to 1 across all zones. Adding Laplace noise of scale 1 / epsilon to every zone
and date therefore protects any single user-day (Dwork et al., "Calibrating Noise to Sensitivity in
Private Data Analysis", 2006). Unvisited zones get noise too, as omitting them would leak
information.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.operators.habits import filter_complete_reports
from dwellmap.sources.store import Store
from dwellmap.sources.tables import Table, partition_by_date

PRIVATE_PRESENCE = Table(
    "private_presence",
    "zone_id bigint, report_date date, person_days double",
    partition_by_date("report_date", "report_date"),
)
RELEASE_PARAMETERS = Table(
    "release_terms", "first_date date, last_date date, epsilon double"
)


def person_days(
    reports: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return exact ``person_days`` per zone and date, splitting each user-day by report count.

    Shares are summed as decimals, so the result does not depend on row order.
    """
    dated_reports = filter_complete_reports(reports).withColumn(
        "report_date", times.date_of("ts")
    )
    report_counts = (
        dated_reports.filter(
            F.col("report_date").between(str(start_date), str(end_date))
        )
        .groupBy("user_id", "report_date", "zone_id")
        .count()
        .join(zones, "zone_id", "left_semi")
    )
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy("user_id", "report_date")
    )
    shares = report_counts.select(
        "zone_id", "report_date", share.cast("decimal(18,17)").alias("share")
    )
    zero_rows = zones.selectExpr(
        "zone_id", f"explode(sequence(DATE '{start_date}', DATE '{end_date}'))", "0BD"
    )
    grouped = shares.union(zero_rows).groupBy("zone_id", "report_date")
    return grouped.agg(F.expr("double(sum(share)) AS person_days"))


def publish_presence(
    store: Store,
    reports: DataFrame,
    zones: DataFrame,
    period: tuple[date, date],
    seed: str,
    epsilon: float = 1.0,
) -> None:
    """Overwrite the release and its parameters together. Both ends of ``period`` are inclusive.

    Anyone who knows the ``seed`` can remove the noise, so it must be long, random and secret.
    Rotate it when the reports change, or subtracting two releases reveals the exact difference.
    """
    start_date, end_date = period
    if epsilon <= 0 or end_date < start_date:
        raise ValueError(
            "epsilon must be positive, and the period must not end before it starts"
        )
    noise = (
        _laplace_noise(hashlib.sha256(f"{seed}/{float(epsilon)}".encode()).hexdigest())
        / epsilon
    )
    exact = person_days(reports, zones, start_date, end_date)
    noisy = exact.withColumn("person_days", F.col("person_days") + noise)
    parameters = store.spark.range(1).select(
        F.lit(start_date), F.lit(end_date), F.lit(float(epsilon))
    )
    store.together(
        lambda: store.overwrite(PRIVATE_PRESENCE, noisy),
        lambda: store.overwrite(
            RELEASE_PARAMETERS, parameters.toDF(*RELEASE_PARAMETERS.columns)
        ),
    )


def _laplace_noise(key: str) -> Column:
    """Derive unit-scale noise from a keyed hash of zone and date, so retries are deterministic."""
    digest = F.sha2(F.concat_ws("/", F.lit(key), "zone_id", "report_date"), 256)
    u1, u2 = (
        F.conv(digest.substr(pos, 13), 16, 10).cast("double") + 0.5 for pos in (1, 14)
    )
    return F.log(u1 / u2)
