"""Window counts must be exact across block boundaries, with each changed window written once."""

from dwellmap.sources.tables import REPORTS
from dwellmap.streaming import presence
from dwellmap.streaming.replay import Feed, replay
from tests.metering import count_parquet_rows
from tests.support import assert_same_rows, at, make_df


def test_batch_writes_one_row_per_changed_window(spark):
    slots = range(100)
    reports = [
        {"id": n, "user_id": n % 3, "zone_id": 1, "ts": at(15 * n + 1)} for n in slots
    ]
    feed = Feed(REPORTS, make_df(spark, REPORTS, reports), "id")
    store = replay(spark, presence.keep_zone_occupancy, feed, deliveries=2)
    window_counts = {
        start: sum(start <= n < start + 4 for n in slots)
        for start in range(-3, len(slots))
    }
    expected = [
        (1, at(15 * start), count, min(count, 3))
        for start, count in window_counts.items()
    ]
    assert_same_rows(store.read(presence.OCCUPANCY), expected)
    assert count_parquet_rows(f"{store.root}/occupancy_journal") < 0.6 * len(slots)
