"""Reading a table must not shuffle its journal unnecessarily."""

from dwellmap.sources.tables import Table
from tests.metering import measure_step
from tests.support import make_df, collect_sorted_rows

NOTES = Table("notes", "key bigint, note bigint", key=("key",), sorted_by="key")


def test_read_after_single_merge_does_not_shuffle(spark, store):
    store.overwrite(NOTES, make_df(spark, NOTES, [(1, 0), (2, 0), (3, 0)]))
    store.merge(
        NOTES,
        make_df(spark, NOTES, [(2, 1), (4, 1)]),
        make_df(spark, "key bigint", [(3,)]),
    )
    metrics = measure_step(spark, lambda: collect_sorted_rows(store.read(NOTES)))
    assert metrics.result == [(1, 0), (2, 1), (4, 1)]
    assert metrics.rows_shuffled == 0
