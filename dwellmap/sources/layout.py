"""Sorted Parquet layout and data-skipping filters that limit a scan to a batch's keys.

A table sorted by an integer key is pruned at three levels. Each partition folder holds one key range
and is named after its lower bound. Within a file, Parquet statistics prune row groups and pages.
Where files have overlapping key ranges, as files for the same day do, Bloom filters prune the rest.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dwellmap.sources.tables import Partitioning, Table

FOLDER_BYTES_SETTING = "spark.dwellmap.store.folderBytes"
ROW_GROUP_ROWS_SETTING = "spark.dwellmap.store.rowGroupRows"
_FOLDER_BYTES, _ROW_GROUP_ROWS = 1 << 28, 100_000
_PAGES_PER_GROUP, _ROWS_PER_BLOOM_KEY = 20, 4

_MIN_KEY = -(1 << 63)
_MOST_GROUPS = 4096
_MOST_RANGES = 32
_MOST_LISTED_KEYS = 256


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, disjoint, inclusive ranges covering all requested values of ``column``.

    The ranges may include other values, so they only prune a scan; a join selects the exact rows.
    """

    column: str
    ranges: Sequence[tuple[int, int]]
    has_null: bool = False

    @classmethod
    def of(cls, df: DataFrame, column: str) -> KeyRanges:
        """Build a bounded number of ranges covering the values of ``column`` in ``df``."""
        groups = aggregate_key_ranges(df, column)
        ranges = [(group.low, group.high) for group in groups if group.low is not None]
        return cls(column, ranges, len(ranges) < len(groups))

    @classmethod
    def covering(cls, column: str, ranges: Iterable[tuple[int, int]]) -> KeyRanges:
        """Return the union of ``ranges``, merging any that overlap or are adjacent."""
        merged: list[tuple[int, int]] = []
        for low, high in sorted(ranges):
            if merged and low <= merged[-1][1] + 1:
                low = merged[-1][0]
                high = max(high, merged.pop()[1])
            merged.append((low, high))
        return cls(column, merged)

    def folders(self, lower_bounds: Iterable[str]) -> set[str]:
        """Return the ``partition_by_range`` partitions that overlap these ranges."""
        bounds = _parse_lower_bounds(lower_bounds)
        indices = {0} if self.has_null else set()
        for low, high in self.ranges:
            indices.update(
                range(bisect_right(bounds, low) - 1, bisect_right(bounds, high))
            )
        return {str(bounds[index]) for index in indices}

    def condition(self) -> str:
        """Build a SQL predicate that can be pushed down to Parquet.

        Uses ranges for min/max statistics, plus an IN list for Bloom filters if there are few keys.
        """
        spans = (
            (cluster[0][0], cluster[-1][1])
            for cluster in cluster_ranges(self.ranges, _MOST_RANGES)
        )
        predicate = " OR ".join(
            f"{self.column} BETWEEN {low}L AND {high}L" for low, high in spans
        )
        if 0 < sum(high - low + 1 for low, high in self.ranges) <= _MOST_LISTED_KEYS:
            keys = (
                f"{key}L" for low, high in self.ranges for key in range(low, high + 1)
            )
            predicate = f"({predicate}) AND {self.column} IN ({', '.join(keys)})"
        return f"({predicate or 'false'} OR {self.column} IS NULL AND {self.has_null})"


def aggregate_key_ranges(df: DataFrame, column: str, *aggregates: str) -> list[Row]:
    """Group nearby keys and return each group's ``low``, ``high`` and aggregates, in key order.

    Starts with one group per key and widens the groups until there are at most ``_MOST_GROUPS``.
    """
    agg_exprs = [f"min({column}) AS low", f"max({column}) AS high", *aggregates]
    for shift in count(0, 6):
        grouped = df.groupBy(F.shiftright(column, shift).alias("_group"))
        groups = (
            grouped.agg(*map(F.expr, agg_exprs)).drop("_group").take(_MOST_GROUPS + 1)
        )
        if len(groups) <= _MOST_GROUPS:
            return sorted(groups, key=lambda group: (group.low is not None, group.low))


def cluster_ranges[T: Sequence](
    ranges: Sequence[T], max_clusters: int
) -> list[Sequence[T]]:
    """Split sorted ranges at their widest gaps into at most ``max_clusters`` clusters.

    The first two elements of each range must be its low and high keys.
    """
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = sorted({0, *indices_by_gap[: max_clusters - 1], len(ranges)})
    return [ranges[start:end] for start, end in pairwise(split_indices)]


def partition_by_range(column: str, lower_bounds: Iterable[str]) -> Partitioning:
    """Define one range partition per lower bound, plus one for smaller keys and nulls."""
    bounds = _parse_lower_bounds(lower_bounds)
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in bounds)})"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    binary_search = f"(place, step) -> place + IF(get({bounds_sql}, place + step) <= {column}, step, 0)"
    return Partitioning(
        "from_key",
        f"{bounds_sql}[aggregate(array({steps}), 0, {binary_search})]",
        column,
    )


def compute_range_boundaries(df: DataFrame, column: str, parts: int) -> set[str]:
    """Return boundary keys that split ``df`` into partitions of roughly equal row count.

    Rows with the same key always fall in the same partition.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{i / parts}D' for i in range(1, parts))})"
    )
    boundaries = df.agg(F.percentile_approx(column, percentiles, 20 * parts)).first()[0]
    return set(map(str, boundaries or ()))


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the target range partition size in bytes. Partitions are split at twice this size."""
    return int(spark.conf.get(FOLDER_BYTES_SETTING, str(_FOLDER_BYTES)))


def get_writer_options(spark: SparkSession, table: Table) -> dict[str, object]:
    """Return Parquet options for a sorted table: small row groups and pages, any Bloom filter."""
    if not (column := table.sorted_by):
        return {}
    rows_per_group = int(spark.conf.get(ROW_GROUP_ROWS_SETTING, str(_ROW_GROUP_ROWS)))
    size_options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.page.row.count.limit": max(rows_per_group // _PAGES_PER_GROUP, 1),
    }
    # Parquet omits the Bloom filter for dictionary-encoded columns.
    bloom_filter_options = {
        f"parquet.enable.dictionary#{column}": False,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.expected.ndv#{column}": max(
            rows_per_group // _ROWS_PER_BLOOM_KEY, 1
        ),
        f"parquet.bloom.filter.fpp#{column}": 0.001,
    }
    return (
        size_options | bloom_filter_options if table.has_bloom_filter else size_options
    )


def _parse_lower_bounds(lower_bounds: Iterable[str]) -> list[int]:
    return sorted({_MIN_KEY, *map(int, lower_bounds)})
