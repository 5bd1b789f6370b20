"""Roll back a bad nightly run by restoring an earlier store version, and diff the snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.plans import nightly
from dwellmap.plans.deletion import get_oldest_restorable_version
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.sources.store import Store
from dwellmap.sources.tables import (
    POINTS,
    POLYGONS,
    REPORTS,
    SCORE_LOG,
    ZONE_EDGES,
    ZONES,
    Table,
)

# The tables that a nightly run modifies, each with the column that identifies an item in a diff.
ITEM_KEY_COLUMNS = {
    REPORTS: "id",
    POLYGONS: "osm_id",
    POINTS: "osm_id",
    ZONES: "zone_id",
    ZONE_EDGES: "parent_id",
    SCORE_LOG: "zone_id",
}
# (value column, order column): a diff shows the value from the item's highest-ordered row.
_VALUE_COLUMNS = {ZONES: ("ratio", "zone_id"), SCORE_LOG: ("score", "log_id")}


def restore_version(store: Store, version: int) -> None:
    """Roll a bootstrapped store back to an earlier version, and republish its score map.

    All tables and marks are restored atomically without copying or recomputing data, and later
    nightly updates can then be rerun. Nothing changes if the version is unknown, has missing files,
    or predates the last erasure or expiry, whose deleted rows must never be restored.
    """
    if 0 < version < get_oldest_restorable_version(store):
        raise ValueError(
            f"version {version} holds rows that have since been erased or expired"
        )
    with store.transaction():
        store.return_to(version)
        if store.mark(nightly.LAST_APP_ZONE_KEY) is None:
            raise ValueError(f"version {version} wasn't set up for nightly updates")
        nightly.publish_map(store)


def take_snapshot(store: Store) -> dict[Table, DataFrame]:
    """Return the tables in ``ITEM_KEY_COLUMNS``, pinned to the current version."""
    return {table: store.read(table) for table in ITEM_KEY_COLUMNS}


def diff_snapshots(
    before: Mapping[Table, DataFrame], after: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each ``saved_table`` and ``item`` that differs between snapshots, ignoring edge ids.

    Each row has the item's row count in both snapshots and, for a zone, its ratio or latest logged
    score as the value.
    """
    return union_all_by_name(
        _diff_table(table, before=before[table], after=after[table])
        for table in ITEM_KEY_COLUMNS
    )


def _diff_table(table: Table, **sides: DataFrame) -> DataFrame:
    columns = [name for name in table.columns if name != "edge_id"]
    value_col, order_col = _VALUE_COLUMNS.get(table, ("double(NULL)", "0"))
    row_counts = (
        union_all_by_name(
            df.withColumn("side", F.lit(side)) for side, df in sides.items()
        )
        .groupBy(*columns)
        .agg(*(F.expr(f"count_if(side = '{side}') AS n_{side}") for side in sides))
    )
    items = row_counts.groupBy(F.col(ITEM_KEY_COLUMNS[table]).alias("item")).agg(
        *(F.expr(f"sum(n_{side}) AS rows_{side}") for side in sides),
        *(
            F.expr(
                f"max_by({value_col}, IF(n_{s} > 0, {order_col}, NULL)) AS value_{s}"
            )
            for s in sides
        ),
        F.expr("bool_or(n_before != n_after) AS differs"),
    )
    return (
        items.filter("differs")
        .drop("differs")
        .withColumn("saved_table", F.lit(table.name))
    )
