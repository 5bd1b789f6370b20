"""Helpers for measuring a job's store reads, writes and shuffle volume."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dwellmap.sources.store import Store


class MeteredStore(Store):
    """A store reopened at the same root that records its scans."""

    def __init__(self, store: Store) -> None:
        super().__init__(store.spark, store.root)
        self._scans, self._rows_at_start = {}, count_parquet_rows(self.root)

    def _scan(self, table, folders, where="true"):
        if folders:
            self._scans[*folders, where] = super()._scan(table, folders, where)
        return super()._scan(table, folders, where)

    def share_read(self) -> float:
        """Return the rows read by all distinct scans as a fraction of the initial row count.

        Rows skipped by Parquet predicate pushdown are not counted.
        """
        return sum(map(rows_decoded, self._scans.values())) / self._rows_at_start

    def rows_written(self) -> int:
        return count_parquet_rows(self.root) - self._rows_at_start


def rows_decoded(scan: DataFrame) -> int:
    """Run a scan and return the number of rows it reads from files before Spark filters them."""
    execution = scan.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_parquet_rows(directory: str) -> int:
    """Count the rows in all Parquet files under a directory, recursively."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


class StepMetrics(NamedTuple):
    """A step's result, with the input and shuffle row counts of its Spark jobs."""

    result: Any
    rows_read: int
    rows_shuffled: int


def measure_step(spark: SparkSession, step: Callable[[], Any]) -> StepMetrics:
    """Run a step and sum Spark's input and shuffle metrics across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = step()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first, so some may be missing.
    retained_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
    return StepMetrics(
        result,
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
    )
