"""Output tables with atomic multi-table transactions.

Plain Parquet has no transactions, so Spark always writes to new folders and a small manifest file
records which folders make up each table::

    <root>/score_log/write=w1f3a/score_date=2022-04-03/part-....parquet
    <root>/manifests/000000000007.json

Uncommitted writes are never visible to readers. Nothing is overwritten, so readers of an older
version are unaffected; ``unused_folders`` lists what a retention job may delete. A store supports
one writer at a time.

Changes to a keyed table are appended to a small *journal* table, which is merged on read and
periodically compacted into the base table. A change therefore writes only the affected rows.
Lookups rely on Parquet data skipping; see ``layout``.
"""

from __future__ import annotations

import copy
import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellmap.primitives.concurrency import run_concurrently
from dwellmap.primitives.relational import (
    semi_join_null_safe,
    union_all_by_name,
    anti_join_null_safe,
)
from dwellmap.primitives.scratch import new_scratch_path
from dwellmap.sources import layout
from dwellmap.sources.files import FileSystemClient, ManagedFolder
from dwellmap.sources.layout import KeyRanges
from dwellmap.sources.tables import Partitioning, Table

# Spark's folder name for a null partition value, and our manifest key for an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""
_MOST_FOLDERS = 32


class _WriteRecord(NamedTuple):
    """A folder written for a table, and the first version that could reference it."""

    table: Table
    folder: ManagedFolder
    version: int


class Store:
    """A folder of versioned tables and marks (metadata values that track job progress)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystemClient(spark, self.root)
        self._own_writes: list[_WriteRecord] = []
        self._in_transaction = False
        self._version = _find_latest_version(self._files)
        self._manifest = _read_manifest(self._files, self._version)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, root: str | None = None) -> Store:
        """Create an empty store at ``root``, or by default in the shared scratch folder."""
        store = cls(spark, root or new_scratch_path(spark, purpose))
        if store._version:
            raise FileExistsError(f"{store.root} already holds a store")
        return store

    @property
    def version(self) -> int:
        """The latest committed version, starting at 1; 0 for an empty store."""
        return self._version

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def mark(self, name: str) -> Any:
        """Return the metadata value stored under ``name``, or None."""
        return self._manifest["marks"].get(name)

    def partitions(self, table: Table) -> set[str]:
        """Return the partition values of the stored table."""
        return set(self._manifest["tables"].get(table.name, {}))

    def folders(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the table's current data folders, optionally limited to ``partitions``."""
        folder_map = self._manifest["tables"].get(table.name, {})
        selected = (
            folder_map if partitions is None else folder_map.keys() & set(partitions)
        )
        return [
            f"{self.root}/{folder}"
            for value in sorted(selected)
            for folder in folder_map[value]
        ]

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Collect the partitions of ``table`` that ``df`` maps to: one short value per folder."""
        if not table.has_partitions:
            return {_UNPARTITIONED}
        return {
            row[0]
            for row in df.selectExpr(self._partition_name(table)).distinct().collect()
        }

    def read(
        self,
        table: Table,
        partitions: Iterable[str] | None = None,
        keys: KeyRanges | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current table, including this transaction's writes; empty if never written.

        Optionally filter by partition, by ranges of the sort column, and by a SQL predicate.
        """
        scan_partitions = partitions = None if partitions is None else list(partitions)
        if keys and partitions is None and table.has_key_ranges:
            scan_partitions = keys.folders(self.partitions(table))
        key_filter = keys.condition() if keys else "true"
        df = self._scan(
            table, self.folders(table, scan_partitions), f"{key_filter} AND ({where})"
        )
        if not self.has(_journal_table(table)):
            return df
        journal_folders = self.folders(_journal_table(table))
        latest_df = journal_df = self._scan(
            _journal_table(table), journal_folders, key_filter
        )
        if len(journal_folders) > 1:
            last_entry = F.max("entry").over(Window.partitionBy(*table.key))
            latest_df = journal_df.withColumn("_last", last_entry).filter(
                "entry = _last"
            )
        upserts_df = latest_df.filter(f"is_row AND ({where})").select(*table.columns)
        if partitions is not None:
            upserts_df = upserts_df.filter(
                F.expr(self._partition_name(table)).isin(partitions)
            )
        return anti_join_null_safe(df, journal_df.select(*table.key)).union(upserts_df)

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return stored rows matching ``keys_df`` on its columns, pruning the scan if possible."""
        partitions = keys = None
        if (
            self.has(table)
            and table.partitioning
            and table.partitioning.source in keys_df.columns
        ):
            partitions = self.partitions_of(table, keys_df)
        if self.has(table) and table.sorted_by in keys_df.columns:
            keys = KeyRanges.of(keys_df, table.sorted_by)
        return semi_join_null_safe(self.read(table, partitions, keys), keys_df)

    def read_since(self, table: Table, start_date: str | None) -> DataFrame:
        """Read a date-partitioned table from an ISO date onward, including null-date rows."""
        days = self.partitions(table)
        if self.has(_journal_table(table)):
            days |= self.partitions_of(table, self.read(_journal_table(table)))
        return self.read(
            table, {day for day in days if start_date and day >= start_date}
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List the table and journal folders that the current version doesn't reference."""
        unused = []
        for target in (table, _journal_table(table)):
            paths = [f"{target.name}/{name}" for name in self._files.names(target.name)]
            if target.has_partitions:
                paths = [
                    f"{path}/{name}"
                    for path in paths
                    for name in self._files.names(path)
                ]
            unused += sorted(
                {f"{self.root}/{name}" for name in paths} - set(self.folders(target))
            )
        return unused

    def purge(self, spared_versions: int = 0) -> None:
        """Delete unreferenced folders written by this instance.

        This is the only operation that can break readers: those over ``spared_versions`` behind.
        Folders written by earlier runs are never deleted; ``unused_folders`` still lists them.
        """
        if self._in_transaction:
            raise RuntimeError(
                "nothing can be purged before the transaction is published"
            )
        min_version = self._version - spared_versions
        if not (
            candidates := [
                write for write in self._own_writes if write.version <= min_version
            ]
        ):
            return
        # Only a restore can reference a dropped folder again, so skip the intermediate versions.
        referenced = _get_referenced_folders(
            _read_manifest(self._files, min_version)
        ) | _get_referenced_folders(self._manifest)
        for write in candidates:
            if not _remove_unreferenced_parts(write, referenced):
                self._own_writes.remove(write)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and marks atomically on exit, or roll back on failure.

        Nested blocks join the outer transaction.
        """
        if self._in_transaction:
            yield
            return
        snapshot = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            sizes = self._manifest["bytes"]
            referenced = _get_referenced_folders(self._manifest)
            self._manifest["bytes"] = {
                path: sizes[path] for path in sizes if path in referenced
            }
            self._files.create_text(
                _manifest_path(self._version + 1), json.dumps(self._manifest)
            )
            self._version += 1
        except BaseException:
            self._manifest = snapshot
            raise
        finally:
            self._in_transaction = False

    def together(self, *writes: Callable[[], Any]) -> list[Any]:
        """Run writes to different tables concurrently in a single transaction."""
        with self.transaction():
            return run_concurrently(self.spark, *writes)

    def set_mark(self, name: str, value: Any) -> None:
        """Store a JSON metadata value, such as a completed step or the last applied batch."""
        with self.transaction():
            self._manifest["marks"][name] = value

    def return_to(self, version: int) -> None:
        """Restore a version's tables and marks as a new commit. All its files must still exist."""
        if not 1 <= version <= self._version:
            raise ValueError(f"{self.root} has no version {version}")
        target_manifest = _read_manifest(self._files, version)
        for folder in sorted(_get_referenced_folders(target_manifest)):
            if self._files.size(folder) < target_manifest["bytes"][folder]:
                raise FileNotFoundError(
                    f"version {version} lacks files in {self.root}/{folder}"
                )
        with self.transaction():
            self._manifest = target_manifest

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self.replace(table, df, partitions=())

    def compact(self, table: Table, max_folders: int = _MOST_FOLDERS) -> None:
        """Rewrite any partitions fragmented across more than ``max_folders`` folders."""
        fragmented = {
            p
            for p in self.partitions(table)
            if len(self.folders(table, [p])) > max_folders
        }
        if fragmented:
            self.replace(table, self.read(table, fragmented), fragmented)

    def add_missing(self, table: Table, df: DataFrame) -> None:
        """Deduplicate ``df`` and insert the rows that are not already in the table."""
        if self.partitions(table):
            df = anti_join_null_safe(
                df, self.read(table, self.partitions_of(table, df))
            )
        with self.transaction():
            self.append(table, table.conform(df).distinct())
            self.compact(table)

    def overwrite(
        self, table: Table, df: DataFrame, file_format: str = "parquet"
    ) -> None:
        """Replace the entire table with ``df``."""
        with self.transaction():
            self.replace(table, df, self.partitions(table), file_format)
            self._manifest["tables"].pop(_journal_table(table).name, None)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        outdated: DataFrame,
        affected: set[str] | None = None,
    ) -> None:
        """Insert ``df`` and delete the existing rows that match ``outdated`` on its columns.

        For a keyed table, ``outdated`` holds keys, and the rows for every key in either input are
        replaced through the journal. Otherwise the partitions that ``outdated`` maps to are
        rewritten; pass them as ``affected`` if already known.
        """
        if table.key and self.has(table):
            self._add_to_journal(table, df, outdated)
            return
        if affected is None:
            affected = (
                self.partitions_of(table, outdated) if self.partitions(table) else set()
            )
        if affected := affected & self.partitions(table):
            df = anti_join_null_safe(self.read(table, affected), outdated).unionByName(
                table.conform(df)
            )
        self.replace(table, df, affected)

    def fold(self, table: Table) -> None:
        """Compact the journal into the table's affected partitions, then drop the journal."""
        if self.has(_journal_table(table)):
            affected = self.partitions_of(table, self.read(_journal_table(table)))
            with self.transaction():
                self.replace(table, self.read(table, affected), affected)
                del self._manifest["tables"][_journal_table(table).name]

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[str],
        file_format: str = "parquet",
    ) -> None:
        """Drop the given partitions and append ``df``."""
        with self.transaction():
            written = self._write(
                table, table.conform(df), partitions, file_format=file_format
            )
            if table.has_key_ranges:
                self._split_large(table, written)

    def _add_to_journal(self, table: Table, df: DataFrame, outdated: DataFrame) -> None:
        entry_id = len(self.folders(_journal_table(table)))
        upserts_df = table.conform(df).withColumn("is_row", F.lit(True))
        deletes_df = outdated.select(*table.key).withColumn("is_row", F.lit(False))
        changes_df = union_all_by_name([upserts_df, deletes_df]).withColumn(
            "entry", F.lit(entry_id)
        )
        with self.transaction():
            self.append(_journal_table(table), changes_df.hint("rebalance"))
            if entry_id >= _MOST_FOLDERS:
                self.fold(table)

    def _split_large(self, table: Table, partitions: Iterable[str]) -> None:
        """Split oversized range partitions so that each stays cheap to rewrite."""
        folder_map = self._manifest["tables"][table.name]
        target_bytes = layout.get_target_partition_bytes(self.spark)
        num_splits = {
            p: sum(map(self._manifest["bytes"].get, folder_map[p])) // target_bytes
            for p in partitions
        }
        if oversized := {p for p in num_splits if num_splits[p] > 1}:
            df = self._scan(table, self.folders(table, oversized))
            boundaries = layout.compute_range_boundaries(
                df, table.sorted_by, sum(num_splits[p] for p in oversized)
            )
            if boundaries - oversized:
                self._write(table, df, oversized, boundaries)

    def _scan(self, table: Table, folders: list[str], where: str = "true") -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema)
        df = reader.option("basePath", f"{self.root}/{table.name}").parquet(*folders)
        return df.filter(where).selectExpr(*table.columns)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partitions_to_drop: Iterable[str],
        new_boundaries: Iterable[str] = (),
        file_format: str = "parquet",
    ) -> set[str]:
        """Replace ``partitions_to_drop`` with new folders and return the partitions written."""
        output = ManagedFolder(self.spark, f"{self.root}/{table.name}", "write=w")
        self._own_writes.append(_WriteRecord(table, output, self._version + 1))
        folder = f"{table.name}/{output.name}"
        if partitioning := self._partitioning(table, new_boundaries):
            column = partitioning.column
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            partitioned_df = df.withColumn(column, F.expr(partitioning.expression))
            df = partitioned_df.hint("rebalance", column)
            if table.sorted_by:
                df = df.sortWithinPartitions(column, table.sorted_by)
            writer = df.write.options(**layout.get_writer_options(self.spark, table))
            writer.partitionBy(column).save(output.path, file_format)
            written = {
                name.partition("=")[2]: f"{folder}/{name}" for name in output.names(".")
            }
        else:
            df.write.save(output.path, file_format)
            written = {_UNPARTITIONED: folder}
        folder_map = self._manifest["tables"].setdefault(table.name, {})
        for value in partitions_to_drop:
            folder_map.pop(value, None)
        for value, folder in written.items():
            folder_map.setdefault(value, []).append(folder)
            self._manifest["bytes"][folder] = self._files.size(folder)
        return set(written)

    def _partitioning(
        self, table: Table, new_boundaries: Iterable[str] = ()
    ) -> Partitioning | None:
        if table.has_key_ranges:
            return layout.partition_by_range(
                table.sorted_by, self.partitions(table).union(new_boundaries)
            )
        return table.partitioning

    def _partition_name(self, table: Table) -> str:
        if partitioning := self._partitioning(table):
            return f"coalesce(CAST({partitioning.expression} AS STRING), '{NULL_PARTITION}')"
        return f"'{_UNPARTITIONED}'"


def _manifest_path(version: int) -> str:
    return f"manifests/{version:012d}.json"


def _read_manifest(fs: FileSystemClient, version: int) -> dict[str, dict]:
    if not version:
        return {"tables": {}, "marks": {}, "bytes": {}}
    manifest = json.loads(fs.read_text(_manifest_path(version)))
    if "bytes" not in manifest:
        raise ValueError(
            "this store has the hash buckets of dwellmap 0.1; set up a new one"
        )
    return manifest


def _get_referenced_folders(manifest: dict[str, dict]) -> set[str]:
    tables = manifest["tables"].values()
    return {
        path for folder_map in tables for paths in folder_map.values() for path in paths
    }


def _find_latest_version(fs: FileSystemClient) -> int:
    """Return the latest version, or 0. Versions are consecutive, allowing an exponential search."""

    def is_missing(version: int) -> bool:
        return not fs.exists(_manifest_path(version))

    if (name := fs.any_name("manifests")) is None:
        return 0
    low, step = int(name.removesuffix(".json")), 1
    while not is_missing(low + step):
        low, step = low + step, 2 * step
    return low + bisect_left(range(low + 1, low + step), True, key=is_missing)


def _remove_unreferenced_parts(write: _WriteRecord, referenced: set[str]) -> bool:
    """Delete a write's folders that are not ``referenced``, and return whether any remain."""
    path = f"{write.table.name}/{write.folder.name}"
    partition_folders = write.folder.names(".") if write.table.has_partitions else []
    unused = [name for name in partition_folders if f"{path}/{name}" not in referenced]
    if path not in referenced and unused == partition_folders:
        write.folder.remove()
        return False
    for name in unused:
        write.folder.remove(name)
    return True


@cache
def _journal_table(table: Table) -> Table:
    """Return the journal table, whose numbered entries hold new rows and key-only tombstones."""
    return Table(f"{table.name}_journal", f"{table.ddl}, entry int, is_row boolean")
