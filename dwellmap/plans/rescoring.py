"""Maintain zone scores incrementally, per user.

Alongside the scores, the store keeps each user's stay weights and each zone's weight histogram.
When a user's counts change, the old weights are subtracted from the histogram and the new ones are
added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.operators import scores, stays
from dwellmap.plans.report_history import ingest_uploads
from dwellmap.plans.retention import EXPIRED_STAYS, compute_all_time_stay_counts
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import ScoreRules
from dwellmap.sources.store import Store
from dwellmap.sources.tables import REPORTS, Table

STAY_WEIGHTS = Table(
    "stay_weights",
    "user_id bigint, zone_id bigint, stay_reports bigint, weight double",
    key=("user_id", "zone_id"),
    sorted_by="user_id",
)
WEIGHT_HISTOGRAM = Table(
    "weight_tally",
    "zone_id bigint, hundredths bigint, users bigint",
    key=("zone_id",),
    sorted_by="zone_id",
)
ZONE_SCORES = Table(
    "zone_scores",
    "zone_id bigint, users bigint, score double",
    key=("zone_id",),
    sorted_by="zone_id",
)


def score_full_history(
    store: Store, zones: DataFrame, rules: ScoreRules = ScoreRules()
) -> None:
    """Score the full report history, and persist the state that incremental updates need."""
    _require_all_time_rules(rules)
    with store.transaction():
        store.overwrite(
            STAY_WEIGHTS,
            scores.with_stay_weights(_load_stay_counts(store, rules), rules),
        )
        store.overwrite(
            WEIGHT_HISTOGRAM,
            scores.build_weight_histogram(store.read(STAY_WEIGHTS), rules),
        )
        rescore_from_histogram(store, zones, rules)


def rescore_from_histogram(
    store: Store, zones: DataFrame, rules: ScoreRules = ScoreRules()
) -> None:
    """Rescore all zones from the stored histogram. Required after zone ratios change."""
    store.overwrite(
        ZONE_SCORES,
        scores.compute_scores_from_histogram(
            store.read(WEIGHT_HISTOGRAM), zones, rules
        ),
    )


def rescore_with_uploads(
    store: Store,
    raw_uploads: DataFrame,
    zones: DataFrame,
    rules: ScoreRules = ScoreRules(),
) -> None:
    """Upsert uploads into the history, and recompute stays and scores for the affected users.

    A correction can reassign a report to another user, so its previous user is affected too.
    """
    with store.transaction():
        users = materialize(
            union_all_by_name(ingest_uploads(store, raw_uploads))
            .select("user_id")
            .distinct()
        )
        update_scores(
            store, users, _load_stay_counts(store, rules, users), zones, rules
        )


def update_scores(
    store: Store,
    users: DataFrame,
    counts: DataFrame,
    zones: DataFrame,
    rules: ScoreRules,
) -> None:
    """Replace all stay counts of the given ``users`` with ``counts``, and update the scores.

    Only changed counts are written, and only their zones are rescored.
    """
    _require_all_time_rules(rules)
    old_counts = store.lookup(STAY_WEIGHTS, users)
    # Unchanged counts appear with both signs and cancel out.
    deltas = materialize(
        union_all_by_name(
            [
                counts.withColumn("sign", F.lit(1)),
                old_counts.withColumn("sign", F.lit(-1)),
            ]
        )
        .groupBy("user_id", "zone_id", "stay_reports")
        .agg(F.expr("sum(sign) AS users"))
        .filter("users != 0")
    )

    def rescore_affected_zones() -> None:
        affected_zones = deltas.select("zone_id").distinct()
        weight = scores.weight_hundredths(rules.min_reports, rules.exponent).alias(
            "hundredths"
        )
        histogram = materialize(
            union_all_by_name(
                [
                    store.lookup(WEIGHT_HISTOGRAM, affected_zones),
                    deltas.select("zone_id", weight, "users"),
                ]
            )
            .groupBy("zone_id", "hundredths")
            .agg(F.expr("sum(users) AS users"))
            .filter("users > 0")
        )
        new_scores = scores.compute_scores_from_histogram(histogram, zones, rules)
        store.together(
            lambda: store.merge(WEIGHT_HISTOGRAM, histogram, outdated=affected_zones),
            lambda: store.merge(ZONE_SCORES, new_scores, outdated=affected_zones),
        )

    new_weights = scores.with_stay_weights(deltas.filter("users > 0"), rules)
    outdated_keys = deltas.filter("users < 0").select(*STAY_WEIGHTS.key)
    store.together(
        lambda: store.merge(STAY_WEIGHTS, new_weights, outdated_keys),
        rescore_affected_zones,
    )


def _load_stay_counts(
    store: Store, rules: ScoreRules, users: DataFrame | None = None
) -> DataFrame:
    """Return stay report counts for the given users (default: all), including expired reports."""
    if users is None:
        reports = store.read(REPORTS)
        summary = store.read(EXPIRED_STAYS)
    else:
        reports = materialize(
            store.lookup(REPORTS, users).drop("longitude", "latitude")
        )
        summary = store.lookup(EXPIRED_STAYS, users)
    if store.has(EXPIRED_STAYS):
        return compute_all_time_stay_counts(summary, reports, rules)
    return stays.stay_counts(reports, rules.min_reports)


def _require_all_time_rules(rules: ScoreRules) -> None:
    if rules.daily:
        raise ValueError(
            "these scores cover the whole history; daily scores are kept by date"
        )
