"""Incremental map updates: importing and applying edits, and recomputing affected zone ratios."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from dwellmap.operators import landuse, map_edits
from dwellmap.operators.zones import get_zone_polygons, filter_small_zones
from dwellmap.primitives import spatial
from dwellmap.primitives.concurrency import materialize_all
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import RatioRules
from dwellmap.sources.saved_map import MapStore
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    MAP_CHANGES,
    POINTS,
    POLYGONS,
    RINGS_TYPE,
    TAG_KEYS,
    Table,
    partition_by_date,
    string_columns_ddl,
)

MAP_EDITS = Table(
    "map_edits",
    f"""change_id bigint, osm_id bigint, layer string, verb string, changed_at timestamp_ntz,
    pieces array<{RINGS_TYPE}>, x double, y double, {string_columns_ddl(TAG_KEYS)}""",
    partition_by_date("changed_on", "changed_at"),
)
REJECTED_CHANGES = Table(
    "rejected_changes",
    f"{MAP_CHANGES.ddl}, reason string",
    partition_by_date("changed_on", "changed_at"),
)
# The last change applied to each feature. The row is kept as a tombstone after a delete, so a
# late-arriving edit can't restore the feature.
FEATURE_VERSIONS = Table(
    "feature_versions",
    "layer string, osm_id bigint, change_id bigint",
    key=("layer", "osm_id"),
    sorted_by="osm_id",
)
ZONE_RATIOS = Table(
    "zone_ratios", "zone_id bigint, ratio double", key=("zone_id",), sorted_by="zone_id"
)


class AppliedChanges(NamedTuple):
    """The edits that were applied, and the map rows they replaced or deleted."""

    edits: DataFrame
    old_polygons: DataFrame
    old_points: DataFrame


def save_map(store: Store, polygons: DataFrame, points: DataFrame) -> None:
    """Save the base map that later edits are applied to."""
    MapStore(store).save(polygons, points)


def import_changes(store: Store, changes: DataFrame) -> None:
    """Save valid changes as typed edits and quarantine invalid ones, without modifying the map."""
    edits, invalid_changes = _split_valid_invalid(changes)
    store.together(
        lambda: store.add_missing(REJECTED_CHANGES, invalid_changes),
        lambda: store.merge(
            MAP_EDITS, edits, outdated=edits.select("change_id", "changed_at")
        ),
    )


def apply_changes(store: Store, changes: DataFrame) -> AppliedChanges:
    """Apply each feature's latest valid change to the saved map.

    A change is applied only if it is newer than the last one applied to its feature, so the
    operation is idempotent and tolerates out-of-order delivery.
    """
    key_cols = ["layer", "osm_id"]
    valid_edits, invalid_changes = _split_valid_invalid(changes)
    applied_versions = store.lookup(FEATURE_VERSIONS, valid_edits.select(*key_cols))
    edits = materialize(
        map_edits.get_latest_edits(valid_edits)
        .join(
            applied_versions.withColumnRenamed("change_id", "applied_id"),
            key_cols,
            "left",
        )
        .filter("applied_id IS NULL OR applied_id < change_id")
        .drop("applied_id")
    )
    polygon_ids, point_ids = (
        map_edits.get_edited_ids(edits, layer) for layer in ("polygon", "point")
    )
    old_polygons, old_points, *_ = store.together(
        lambda: MapStore(store).replace(
            POLYGONS, polygon_ids, map_edits.get_upserted_polygons(edits)
        ),
        lambda: MapStore(store).replace(
            POINTS, point_ids, map_edits.get_upserted_points(edits)
        ),
        lambda: store.add_missing(REJECTED_CHANGES, invalid_changes),
        lambda: store.merge(FEATURE_VERSIONS, edits, outdated=edits.select(*key_cols)),
    )
    return AppliedChanges(edits, old_polygons, old_points)


def compute_and_save_ratios(
    store: Store, zones: DataFrame, rules: RatioRules = RatioRules()
) -> None:
    """Compute and save the land-use ratios of all small zones from the saved map."""
    ratios = landuse.zone_ratios(zones, store.read(POLYGONS), store.read(POINTS), rules)
    store.overwrite(ZONE_RATIOS, ratios)


def update_ratios_for_changes(
    store: Store, zones: DataFrame, changes: DataFrame, rules: RatioRules = RatioRules()
) -> None:
    """Apply changes to the saved map and update the saved ratios of the affected zones."""
    with store.transaction():
        affected_zones = materialize(
            find_affected_zones_in_store(
                store, zones, apply_changes(store, changes), rules
            )
        )
        ratios = compute_ratios_for_subset(store, affected_zones, rules)
        store.merge(ZONE_RATIOS, ratios, outdated=affected_zones.select("zone_id"))


def find_affected_zones_in_store(
    store: Store,
    zones: DataFrame,
    applied: AppliedChanges,
    rules: RatioRules = RatioRules(),
) -> DataFrame:
    """Find the small zones whose ratio may have changed, reading only the map near the edits."""
    old_polygons, old_points = materialize_all(
        store.spark, lambda: applied.old_polygons, lambda: applied.old_points
    )
    edit_bounds = map_edits.get_edited_feature_bounds(
        old_polygons, old_points, applied.edits, rules.tags
    )
    zone_polygons = get_zone_polygons(
        filter_small_zones(zones), MapStore(store).near(POLYGONS, edit_bounds, "box")
    )
    polygons = old_polygons.unionByName(materialize(zone_polygons))
    return map_edits.find_affected_zones(
        zones, polygons, old_points, applied.edits, rules.tags
    )


def compute_ratios_for_subset(
    store: Store, zones: DataFrame, rules: RatioRules = RatioRules()
) -> DataFrame:
    """Compute ``zone_ratios`` for a subset of zones, reading only the saved map near them."""
    map_store = MapStore(store)
    zone_polygons = materialize(map_store.features(POLYGONS, zones))
    zone_bounds = spatial.with_bounds(zone_polygons, "box")
    nearby_layers = (
        map_store.near(layer, zone_bounds, "box") for layer in (POLYGONS, POINTS)
    )
    return landuse.zone_ratios(
        zones,
        *map_edits.get_nearby_features(zone_polygons, *nearby_layers, rules.tags),
        rules,
    )


def _split_valid_invalid(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into valid rows in the ``MAP_EDITS`` schema and invalid rows with a reason."""
    validated = materialize(map_edits.validate_changes(changes))
    return MAP_EDITS.conform(validated.filter("reason IS NULL")), validated.filter(
        "reason IS NOT NULL"
    )
