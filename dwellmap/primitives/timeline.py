"""Ordered window operations per key that stay parallel under data skew.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task, and a hot key can hold a
large share of a table, such as the null id shared by all erased users or a busy station zone.
``Timeline`` estimates key sizes from a sample. If no key is oversized it uses the plain window.
Otherwise it range-partitions the large keys into slices, runs the window per slice, and corrects
the rows at the slice boundaries. Sampling only affects the boundaries; results are always exact.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dwellmap.primitives.relational import join_null_safe
from dwellmap.primitives.scratch import materialize
from dwellmap.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.dwellmap.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_SLICE, _IS_CUT = "_slice", "_is_cut"

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}
_COMBINERS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "max": F.greatest,
    "min": F.least,
}


class RunningAggregate(NamedTuple):
    """A per-key aggregate over the current and preceding rows (following rows if ``backward``)."""

    kind: Literal["sum", "max", "min"]
    value: Column | str
    backward: bool = False


class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must be unique per key. ``df`` is read more than once, so it should be a scan or a
    materialized result.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        sliced = _slice_large_keys(df, self._keys, self._order)
        self.is_sliced = sliced is not None
        self._rows = sliced if self.is_sliced else df
        self._parts = [*keys, _SLICE] if self.is_sliced else self._keys

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(_SLICE, _IS_CUT)

    def with_neighbours(
        self,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> Timeline:
        """Add window columns, such as lags and leads, that look up to ``max_offset`` rows away."""
        window_cols = dict(build_columns(self._window(self._parts)))
        if not self.is_sliced:
            return self._with_rows(self._rows.withColumns(window_cols))
        padded = self._rows.withColumn("_lent", F.lit(False)).unionByName(
            self._lent_rows(max_offset)
        )
        return self._with_rows(
            padded.withColumns(window_cols).filter("NOT _lent").drop("_lent")
        )

    def with_running(self, **aggregates: RunningAggregate) -> Timeline:
        """Add running aggregates. Each slice starts from the total of the slices before it."""
        partials = {
            name: _AGGREGATES[kind](value).over(self._so_far(self._parts, backward))
            for name, (kind, value, backward) in aggregates.items()
        }
        df = self._rows.withColumns(partials)
        if not self.is_sliced:
            return self._with_rows(df)
        # Safe to broadcast: one row per slice, and the shuffle partition count bounds the slices.
        carried_totals = F.broadcast(self._carried_totals(aggregates))
        combined = {
            name: _COMBINERS[aggregate.kind](F.col(name), F.col("_carried")[name])
            for name, aggregate in aggregates.items()
        }
        df = join_null_safe(df, carried_totals, self._parts, "left")
        return self._with_rows(df.withColumns(combined).drop("_carried"))

    def runs(
        self,
        continues_run: Callable[[WindowSpec], Column],
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        """Return one row per maximal run of rows linked by ``continues_run`` (gaps and islands).

        Each run has its keys, the ``order_by`` values of its first row and the ``aggregates``.
        Runs that meet at a slice boundary are merged by the same rules, so each aggregate must be
        named after its input column and must give the same result when applied in stages.
        """
        if not self.is_sliced:
            return self._fuse(self._rows, self._keys, continues_run, aggregates)
        partial_runs = materialize(
            self._fuse(
                self._rows.filter(_IS_CUT), self._parts, continues_run, aggregates
            )
        )
        window = self._window(self._parts)
        is_interior = (
            F.lag(_SLICE).over(window).isNotNull()
            & F.lead(_SLICE).over(window).isNotNull()
        )
        partial_runs = partial_runs.withColumn("_in_middle", is_interior)
        merged_runs = self._fuse(
            partial_runs.filter("NOT _in_middle"),
            self._keys,
            lambda key_window: continues_run(key_window)
            & (F.lag(_SLICE).over(key_window) != F.col(_SLICE)),
            aggregates,
        )
        unsliced_runs = self._fuse(
            self._rows.filter(f"NOT {_IS_CUT}"), self._keys, continues_run, aggregates
        )
        return unsliced_runs.union(merged_runs).union(
            partial_runs.filter("_in_middle").select(*merged_runs.columns)
        )

    def _fuse(
        self,
        df: DataFrame,
        partition_by: list[str],
        continues_run: Callable[[WindowSpec], Column],
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        window = self._window(partition_by)
        is_run_start = (F.row_number().over(window) == 1) | ~F.coalesce(
            continues_run(window), F.lit(False)
        )
        run_start = F.last(
            F.when(F.col("_opens"), F.struct(*self._order)), ignorenulls=True
        )
        return (
            df.withColumn("_opens", is_run_start)
            .withColumn("_opener", run_start.over(self._so_far(partition_by)))
            .groupBy(
                *partition_by,
                *(F.col("_opener")[name].alias(name) for name in self._order),
            )
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )

    def _lent_rows(self, max_offset: int) -> DataFrame:
        """Replicate the rows near each slice boundary to the other slices within ``max_offset``."""
        sliced = self._rows.filter(_IS_CUT)
        first_rows, last_rows = (
            sliced.withColumn(
                "_place", F.row_number().over(self._window(self._parts, backward))
            )
            .filter(F.col("_place") <= max_offset)
            .drop("_place")
            for backward in (False, True)
        )
        nearby_slices = F.collect_set(_SLICE).over(
            self._window(self._keys).rowsBetween(-max_offset, max_offset)
        )
        return (
            first_rows.unionByName(last_rows)
            .distinct()
            .withColumn("_borrowers", F.array_except(nearby_slices, F.array(_SLICE)))
            .withColumn(_SLICE, F.explode("_borrowers"))
            .drop("_borrowers")
            .withColumn("_lent", F.lit(True))
        )

    def _carried_totals(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        slice_aggs, prefix_aggs = [], []
        for name, (kind, value, backward) in aggregates.items():
            window = Window.partitionBy(*self._keys).orderBy(
                F.desc(_SLICE) if backward else _SLICE
            )
            preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
            slice_aggs.append(_AGGREGATES[kind](value).alias(name))
            prefix_aggs.append(
                _AGGREGATES[kind](name).over(preceding_slices).alias(name)
            )
        slice_totals = self._rows.filter(_IS_CUT).groupBy(*self._parts).agg(*slice_aggs)
        return slice_totals.select(
            *self._parts, F.struct(*prefix_aggs).alias("_carried")
        )

    def _window(self, partition_by: list[str], backward: bool = False) -> WindowSpec:
        order_by = [F.desc(name) for name in self._order] if backward else self._order
        return Window.partitionBy(*partition_by).orderBy(*order_by)

    def _so_far(self, partition_by: list[str], backward: bool = False) -> WindowSpec:
        return self._window(partition_by, backward).rowsBetween(
            Window.unboundedPreceding, 0
        )

    def _with_rows(self, df: DataFrame) -> Timeline:
        updated = copy.copy(self)
        updated._rows = df
        return updated


def _slice_large_keys(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame | None:
    """Flag the rows of sliced keys and add a slice number. Return None if no key is oversized."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_rows)
    sample_rate = samples_per_slice / min_rows
    key_counts = df.select(*keys).sample(sample_rate, seed=1).groupBy(*keys).count()
    total_count, max_count = key_counts.selectExpr("sum(count)", "max(count)").first()
    if total_count is None:
        return None
    num_partitions = get_shuffle_partitions(spark)
    if max_count <= max(2 * samples_per_slice, total_count / num_partitions):
        return None
    max_slices = _SLICES_PER_TASK * num_partitions
    rows_per_slice = max(min_rows, total_count / sample_rate / max_slices)

    # This sample holds about `samples_per_slice * max_slices` rows regardless of the table size.
    # That bounds both the lists collected here and the slice boundaries that are broadcast.
    boundaries = materialize(
        df.select(*keys, F.struct(*order_by).alias("_place"))
        .sample(samples_per_slice / rows_per_slice, seed=2)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_place")).alias("_places"))
        .selectExpr(
            *keys,
            f"filter(_places, (p, i) -> i > 0 AND i % {samples_per_slice} = 0) AS _cuts",
        )
        .filter("size(_cuts) > 0")
    )
    # A row's slice is the number of boundaries at or before it, found by an unrolled binary search.
    sliced = join_null_safe(df, F.broadcast(boundaries), keys, "left")
    sliced = sliced.selectExpr("*", f"_cuts IS NOT NULL AS {_IS_CUT}", "0 AS _passed")
    for step in (2**bit for bit in reversed(range((2 * max_slices).bit_length()))):
        reaches_boundary = (
            f"get(_cuts, _passed + {step - 1}) <= struct({', '.join(order_by)})"
        )
        sliced = sliced.withColumn(
            "_passed", F.expr(f"_passed + IF({reaches_boundary}, {step}, 0)")
        )
    # A generator stops Spark from inlining the steps, which would double the expression per step.
    return sliced.withColumn(_SLICE, F.expr("explode(array(_passed))")).drop(
        "_cuts", "_passed"
    )
