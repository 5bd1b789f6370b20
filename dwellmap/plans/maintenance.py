"""Maintenance jobs for the app's tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from dwellmap.operators import audit, upkeep
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    APP_USERS,
    REPORTS,
    SCORE_LOG,
    ZONE_EDGES,
    ZONES,
    Source,
    Table,
)

ORPHANS = Table("orphans", "reference string, row_key bigint, value bigint")
MERGED_ZONES = Table("merged_zones", "removed_id bigint, survivor_id bigint")


def audit_references(source: Source, store: Store) -> DataFrame:
    """Check referential integrity, save the orphan rows and return their counts per foreign key."""
    tables = {table: source.read(table) for table in audit.LINKED_TABLES}
    store.overwrite(ORPHANS, audit.find_orphan_rows(tables))
    return audit.summarize_orphans(tables, store.read(ORPHANS))


def merge_duplicate_zones(source: Source, store: Store) -> None:
    """Deduplicate zones by OSM id and save all tables with their zone references remapped."""
    zones = source.read(ZONES)
    with store.transaction():
        store.add_missing(MERGED_ZONES, upkeep.find_duplicate_zones(zones))
        duplicates = store.read(MERGED_ZONES)
        removed_ids = duplicates.selectExpr("removed_id AS zone_id")
        updated_tables = {
            ZONES: zones.join(removed_ids, "zone_id", "left_anti"),
            ZONE_EDGES: upkeep.remap_links(source.read(ZONE_EDGES), duplicates),
            REPORTS: upkeep.remap_zone_ids(source.read(REPORTS), "zone_id", duplicates),
            APP_USERS: upkeep.remap_zone_ids(
                source.read(APP_USERS), "last_zone_id", duplicates
            ),
            SCORE_LOG: upkeep.remap_zone_ids(
                source.read(SCORE_LOG), "zone_id", duplicates
            ),
        }
        store.together(
            *(
                partial(store.overwrite, table, df)
                for table, df in updated_tables.items()
            )
        )


def refresh_live_counts(source: Source, store: Store) -> None:
    """Recompute and save each user's last zone and each zone's live count."""
    zones = source.read(ZONES)
    users = upkeep.with_last_zones(source.read(APP_USERS), source.read(REPORTS), zones)
    with store.transaction():
        store.overwrite(APP_USERS, users)
        store.overwrite(ZONES, upkeep.with_live_counts(zones, store.read(APP_USERS)))
