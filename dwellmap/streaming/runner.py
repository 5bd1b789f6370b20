"""Shared streaming helpers for reading input folders and applying each batch exactly once.

Reports can arrive days late and must still be counted, so no watermark could safely evict their
state. The jobs therefore keep history in stored tables, partitioned by date or id, rather than on
the executors. Each job returns a ``DataStreamWriter``; choose a trigger and ``start()`` it. Each
job needs a dedicated store, which also holds its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dwellmap.primitives.scratch import materialize, scratch_scope
from dwellmap.sources.store import Store
from dwellmap.sources.tables import Table

LAST_BATCH_KEY = "stream/last-batch"
RETAINED_BATCHES_SETTING = "spark.dwellmap.stream.sparedBatches"
_DEFAULT_RETAINED_BATCHES = "100"


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def build_store_writer(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` once per micro-batch in a store transaction.

    The batch ID is committed with the tables, which makes writes idempotent: a batch that Spark
    replays after a restart is skipped if it was already committed.

    Folders written by this run of the stream are purged ``RETAINED_BATCHES_SETTING`` batches
    (default 100) after being superseded. Readers must finish within that retention period.
    """
    retained_batches = int(
        store.spark.conf.get(RETAINED_BATCHES_SETTING, _DEFAULT_RETAINED_BATCHES)
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Even a skipped batch must be consumed so that Spark's streaming state advances.
            materialized_df = materialize(batch_df, store.spark)
            last_batch_id = store.mark(LAST_BATCH_KEY)
            if last_batch_id is not None and batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint is older than the tables in {store.root}"
                )
            if batch_id != last_batch_id:
                with store.transaction():
                    process_batch(materialized_df)
                    store.set_mark(LAST_BATCH_KEY, batch_id)
                store.purge(retained_batches)

    writer = stream.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/checkpoint")


def get_earliest_date(df: DataFrame, column: str) -> str | None:
    """Return the ISO date of the earliest timestamp in ``column``, or None if there is none."""
    return df.selectExpr(f"string(date(min({column})))").first()[0]
