"""Hard deletes, as required for user erasure and data retention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dwellmap.primitives.relational import anti_join_null_safe
from dwellmap.sources.store import Store
from dwellmap.sources.tables import Table

_OLDEST_RESTORABLE_KEY = "deletions/oldest-restorable"


def delete_rows(store: Store, table: Table, unwanted: DataFrame) -> None:
    """Delete rows matching ``unwanted`` by rewriting their partitions.

    Recording the delete in the journal would only hide the rows, not physically remove them.
    """
    store.fold(table)
    if affected_partitions := store.partitions_of(table, store.lookup(table, unwanted)):
        store.replace(
            table,
            anti_join_null_safe(store.read(table, affected_partitions), unwanted),
            affected_partitions,
        )


def bar_earlier_versions(store: Store) -> None:
    """Mark all versions before the one being written as non-restorable."""
    store.set_mark(_OLDEST_RESTORABLE_KEY, store.version + 1)


def get_oldest_restorable_version(store: Store) -> int:
    """Return the earliest version containing no rows that were later hard-deleted."""
    return store.mark(_OLDEST_RESTORABLE_KEY) or 1
