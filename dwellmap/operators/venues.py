"""Venue recommendations: lower-scoring alternatives to shops and amenities in high-risk zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators.placement import with_containing_zones
from dwellmap.operators.score_history import get_latest_scores
from dwellmap.operators.scores import cap_score
from dwellmap.primitives.nearest import find_k_nearest
from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import HIGH_SCORE_THRESHOLD


def get_scored_venues(
    points: DataFrame, zones: DataFrame, polygons: DataFrame, score_log: DataFrame
) -> DataFrame:
    """Return one row per shop or amenity with its ``kind``, smallest zone and latest zone score.

    Venues without a position, zone or score are dropped.
    """
    venues = points.selectExpr(
        "osm_id", "x", "y", "coalesce(shop, amenity) AS kind"
    ).dropna()
    deduplicated = venues.groupBy("osm_id").agg(
        F.expr("min(struct(x, y, kind)) AS venue")
    )
    with_zones = with_containing_zones(
        materialize(deduplicated.select("osm_id", "venue.*")), zones, polygons
    )
    with_smallest_zone = with_zones.selectExpr(
        "* EXCEPT (around)", "get(around, 0).zone_id AS zone_id"
    )
    scored_venues = join_totals(
        with_smallest_zone, get_latest_scores(score_log).drop("score_date"), "zone_id"
    )
    return scored_venues.withColumn("score", cap_score(F.col("score")))


def find_nearest_safer_venues(
    venues: DataFrame, threshold: float = HIGH_SCORE_THRESHOLD, k: int = 3
) -> DataFrame:
    """For each venue scoring at least ``threshold``, find the ``k`` nearest of its kind below it.

    ``venues`` is the output of ``get_scored_venues``.
    """
    venues = materialize(venues.withColumnRenamed("osm_id", "id"))
    risky_venues = venues.filter(F.col("score") >= threshold)
    safer_venues = venues.filter(F.col("score") < threshold)
    return (
        find_k_nearest(risky_venues, safer_venues, k)
        .join(risky_venues, "id")
        .join(
            safer_venues.selectExpr("id AS target_id", "score AS safer_score"),
            "target_id",
        )
        .withColumnsRenamed({"id": "osm_id", "target_id": "safer_osm_id"})
        .select(
            "osm_id",
            "rank_no",
            "kind",
            "zone_id",
            "safer_osm_id",
            "safer_score",
            "distance",
        )
    )
