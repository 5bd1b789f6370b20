"""Backfill by replaying existing tables through a streaming job."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellmap.sources.store import Store
from dwellmap.sources.tables import Table
from dwellmap.streaming.runner import read_parquet_stream


class Feed(NamedTuple):
    """Table rows to replay, with a numeric SQL expression that defines their arrival order."""

    table: Table
    rows: DataFrame
    arrival: str


def replay(
    spark: SparkSession,
    job: Callable[..., DataStreamWriter],
    *feeds: Feed,
    deliveries: int = 3,
    root: str | None = None,
) -> Store:
    """Run ``job(store, *streams)`` over the feeds in a new store at ``root``; return the store.

    Each feed is written to its input folder in ``deliveries`` batches. After each batch, the job
    resumes from its checkpoint, processes all available data and stops, as a scheduled job would.
    """
    root = Store.fresh(spark, "replay", root).root
    input_paths = [f"{root}/inbox/{feed.table.name}" for feed in feeds]
    for batches in zip(*(_split(feed, deliveries) for feed in feeds), strict=True):
        for batch_df, path in zip(batches, input_paths, strict=True):
            batch_df.write.mode("append").parquet(path)
        streams = [
            read_parquet_stream(spark, path, f.table)
            for path, f in zip(input_paths, feeds, strict=True)
        ]
        job(Store(spark, root), *streams).trigger(
            availableNow=True
        ).start().awaitTermination()
    return Store(spark, root)


def _split(feed: Feed, num_batches: int) -> list[DataFrame]:
    """Split the feed into roughly equal batches in arrival order, with null arrivals first."""
    df = feed.rows.withColumn("_arrival", F.expr(f"double({feed.arrival})"))
    quantiles = df.approxQuantile(
        "_arrival", [n / num_batches for n in range(num_batches)], 0.01
    )[1:]
    batch_index = sum(
        (F.when(F.col("_arrival") > q, 1).otherwise(0) for q in quantiles), F.lit(0)
    )
    return [df.filter(batch_index == n).drop("_arrival") for n in range(num_batches)]
