"""Store the report history partitioned by day, and upsert phone uploads into it.

Each partition's files are sorted by user and have Bloom filters on that column, so reading one
user's history skips the others. Uploads identify a report only by its id, which determines neither
its day nor its user. ``REPORT_DAYS`` is an index, sorted by id, that provides both.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from dwellmap.functions import times
from dwellmap.operators import uploads
from dwellmap.primitives.observed import Observed
from dwellmap.primitives.scratch import materialize
from dwellmap.sources.layout import KeyRanges
from dwellmap.sources.store import Store
from dwellmap.sources.tables import REPORT_UPLOADS, REPORTS, Table, partition_by_date

REPORT_DAYS = Table(
    "report_days", "id bigint, user_id bigint, day date", key=("id",), sorted_by="id"
)
REJECTED_UPLOADS = Table(
    "rejected_uploads",
    f"{REPORT_UPLOADS.ddl}, reason string",
    partition_by_date("received_on", "received_at"),
)
SAMPLED_USERS = Table("sampled_users", "user_id bigint")


class IngestResult(NamedTuple):
    """The reports written by an upsert, and the previous versions that they replaced."""

    written: DataFrame
    replaced: DataFrame


def archive_reports(store: Store, reports: DataFrame) -> None:
    """Write the history partitioned by day, and fail if the input and output row counts differ."""
    observed = Observed(reports, reports="count(*)")
    with store.transaction():
        store.overwrite(REPORTS, observed.rows)
        _, written_count = store.together(
            lambda: _rebuild_day_index(store), store.read(REPORTS).count
        )
        # Rescan the input only on a mismatch, which means either a task retry or real data loss.
        if (
            observed.values().reports != written_count
            and (read_count := reports.count()) != written_count
        ):
            raise RuntimeError(f"read {read_count} reports but wrote {written_count}")


def read_reports_by_id(store: Store, ids: DataFrame) -> DataFrame:
    """Look up stored reports by ``id``, pruning the scan to their day partitions and users."""
    if not store.has(REPORT_DAYS):
        _rebuild_day_index(store)
    index_entries = materialize(store.lookup(REPORT_DAYS, ids.select("id")))
    partitions = store.partitions_of(REPORTS, index_entries.selectExpr("day AS ts"))
    user_ranges = KeyRanges.of(index_entries, "user_id")
    return store.read(REPORTS, partitions, user_ranges).join(
        index_entries, "id", "left_semi"
    )


def ingest_uploads(store: Store, raw_uploads: DataFrame) -> IngestResult:
    """Upsert the latest valid upload of each report, and quarantine the invalid ones.

    New reports are appended to their day partitions. Corrections go through the journal to avoid
    rewriting a partition for a few rows. The operation is idempotent.
    """
    validated = materialize(uploads.validate_uploads(raw_uploads))
    written = materialize(
        REPORTS.conform(
            uploads.get_latest_versions(uploads.get_valid_uploads(validated))
        )
    )

    def upsert() -> None:
        store.append(REPORTS, written.join(replaced, "id", "left_anti"))
        if not replaced.isEmpty():
            store.merge(
                REPORTS, written.join(replaced, "id", "left_semi"), outdated=replaced
            )
        store.compact(REPORTS)

    with store.transaction():
        replaced = materialize(read_reports_by_id(store, written))
        store.together(
            upsert,
            lambda: store.merge(
                REPORT_DAYS, _with_day(written), outdated=replaced.select("id")
            ),
            lambda: store.add_missing(
                REJECTED_UPLOADS, uploads.get_invalid_uploads(validated)
            ),
        )
    return IngestResult(written, replaced)


def _rebuild_day_index(store: Store) -> None:
    store.overwrite(REPORT_DAYS, _with_day(store.read(REPORTS)))


def _with_day(reports: DataFrame) -> DataFrame:
    return reports.withColumn("day", times.date_of("ts"))
