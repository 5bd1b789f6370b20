"""A batch of bulletins must write only the report matches whose factor it increases."""

from dwellmap.sources.tables import REPORTS, ZONE_FACTORS
from dwellmap.streaming import feeds
from dwellmap.streaming.replay import Feed, replay
from tests.metering import count_parquet_rows
from tests.support import assert_same_rows, at, make_df


def test_bulletin_with_lower_factor_does_not_rewrite_match(spark):
    reports_df = make_df(
        spark, REPORTS, [{"id": n, "zone_id": n, "ts": at(30)} for n in (1, 2)]
    )
    first_batch = [(zone, at(0), None, "rain", 2.0) for zone in (1, 2)]
    second_batch = [(1, at(10), None, "rain", 1.5), (2, at(10), None, "rain", 3.0)]
    bulletin_feed = Feed(
        ZONE_FACTORS,
        make_df(spark, ZONE_FACTORS, first_batch + second_batch),
        "minute(valid_from)",
    )
    report_feed = Feed(REPORTS, reports_df, "0")
    store = replay(
        spark, feeds.keep_report_factors, report_feed, bulletin_feed, deliveries=2
    )
    assert_same_rows(
        store.read(feeds.REPORT_FACTORS).select("id", "factor"), [(1, 2.0), (2, 3.0)]
    )
    assert count_parquet_rows(f"{store.root}/report_factors_journal") == 1
