"""Join, union and id-generation helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.primitives.scratch import materialize
from dwellmap.session import get_shuffle_partitions


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined.drop(*right_keys.values())


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with an aggregate over the same, possibly skewed, keys.

    Spark splits a skewed join only if both sides come straight from a shuffle. An aggregate is
    already partitioned by its keys, so a rebalance hint forces a small extra shuffle on that side.
    """
    return rows.join(totals.hint("rebalance"), keys, how)


def semi_join_null_safe(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in ``other`` on all of its columns."""
    return join_null_safe(rows, other, other.columns, "left_semi")


def anti_join_null_safe(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows that have no null-safe match in ``other`` on all of its columns."""
    return join_null_safe(rows, other, other.columns, "left_anti")


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the maximum id in ``column``, or 0 if there is no positive id."""
    return max(rows.agg(F.max(column)).first()[0] or 0, 0)


def with_new_ids(
    rows: DataFrame, column: str, after: int, key: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids from ``after + 1`` without moving all rows to a single partition.

    Rows are hashed into buckets by their unique ``key`` and numbered within each, so the ids are
    deterministic across task retries. Only the bucket sizes are collected to the driver.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    bucketed = materialize(
        rows.withColumn("_lane", F.pmod(F.xxhash64(*key), F.lit(num_buckets)))
    )
    sizes = dict(bucketed.groupBy("_lane").count().collect())
    offsets = accumulate(
        (sizes.get(bucket, 0) for bucket in range(num_buckets)), initial=after
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_lane]")
    row_number = F.row_number().over(Window.partitionBy("_lane").orderBy(*key))
    return bucketed.withColumn(column, offset + row_number).drop("_lane")
