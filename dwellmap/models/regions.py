"""Regions within which most movement stays, in the manner of travel-to-work areas.

Every zone starts as a region of its own. In each pass, all regions that leak too much movement join
the neighbour that they are most strongly tied to. At first that halves their number or better, and
each pass works on the smaller graph that the one before left. In the end a few hubs remain, which
take in one neighbour per pass, for as many passes as they need. Those passes are too small to be a
job each, so one task makes them on the graph of the merged regions, provided that it is bounded.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.primitives import graph
from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize

# The task function below travels with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A graph with more ties than this goes on with a distributed pass instead.
_TIES_IN_TASK = 2_000_000


def build_mobility_regions(
    flow_links: DataFrame, min_containment: float = 0.7
) -> DataFrame:
    """Each zone with a move, its ``region_id`` (the lowest zone in it), and figures on that region.

    ``containment`` is the share of the move ends in a region whose other end is in it too. Every
    region reaches ``min_containment``.
    """
    both_ways = "stack(2, source, target, target, source) AS (source, target)"
    ties = materialize(_sum_edge_weights(flow_links.selectExpr(both_ways, "weight")))
    members = ties.selectExpr("source AS zone_id", "source AS region_id").distinct()
    leaky_before = math.inf
    while leaky := (mergers := materialize(_mergers(ties, min_containment))).count():
        if 2 * leaky > leaky_before and ties.count() <= _TIES_IN_TASK:
            merged = materialize(_last_passes(ties, min_containment))
        else:
            merged = graph.connected_components(mergers)
        leaky_before = leaky
        members = _relabel_regions(members, "region_id", merged)
        ties = materialize(
            _sum_edge_weights(
                _relabel_regions(
                    _relabel_regions(ties, "source", merged), "target", merged
                )
            )
        )
    members = materialize(members)
    sizes = members.groupBy("region_id").agg(F.expr("count(*) AS region_zones"))
    figures = sizes.join(
        _compute_region_stats(ties).withColumnRenamed("source", "region_id"),
        "region_id",
    )
    described = join_totals(members, figures, "region_id")
    return described.select("zone_id", "region_id", "region_zones", "containment")


def _sum_edge_weights(ties: DataFrame) -> DataFrame:
    return ties.groupBy("source", "target").agg(F.expr("sum(weight) AS weight"))


def _compute_region_stats(ties: DataFrame) -> DataFrame:
    return ties.groupBy("source").agg(
        F.expr("sum(weight) AS ends"),
        F.expr("sum(IF(source = target, weight, 0)) / sum(weight) AS containment"),
    )


def _mergers(ties: DataFrame, min_containment: float) -> DataFrame:
    """Each leaky region's partner. Dividing by its size keeps a hub from swallowing them all."""
    regions = _compute_region_stats(ties)
    leaky = regions.filter(F.col("containment") < min_containment)
    return (
        ties.filter("source != target")
        .join(leaky, "source", "left_semi")
        .join(regions.selectExpr("source AS target", "ends"), "target")
        .groupBy("source")
        .agg(
            F.expr("min_by(target, struct(-weight / ends * weight, target)) AS target")
        )
    )


def _last_passes(ties: DataFrame, min_containment: float) -> DataFrame:
    """The ``component`` that each region, as ``node``, is part of after all further passes."""
    sized = ties.filter("target IS NOT NULL").join(
        _compute_region_stats(ties).drop("containment"), "source"
    )
    merge = partial(_merge_until_contained, min_containment=min_containment)
    named = ties.selectExpr("source AS node", "source AS component").schema
    return sized.repartition(1).mapInArrow(merge, named)


def _merge_until_contained(
    batches: Iterator[pa.RecordBatch], min_containment: float
) -> Iterator[pa.RecordBatch]:
    """Apply the rule of ``_mergers`` again and again, to regions numbered in the order of ids."""
    ties = pa.Table.from_batches(batches)
    ids, first, source = np.unique(
        ties["source"], return_index=True, return_inverse=True
    )
    target = np.searchsorted(ids, ties["target"])
    weight = ties["weight"].to_numpy()
    count = len(ids)
    own_ends = ties["ends"].to_numpy()[first]
    region = np.arange(count)
    while True:
        ends = np.bincount(region, own_ends, count)
        inside = np.bincount(source, weight * (source == target), count)
        leaks = (source != target) & (inside[source] / ends[source] < min_containment)
        if not leaks.any():
            break
        pairs, pair_no = np.unique(
            source[leaks] * count + target[leaks], return_inverse=True
        )
        (leaky, partner), tie = np.divmod(pairs, count), np.bincount(
            pair_no, weight[leaks]
        )
        ranked = np.lexsort((partner, -tie / ends[partner] * tie, leaky))
        best = ranked[np.unique(leaky[ranked], return_index=True)[1]]
        merged = graph.label_components(leaky[best], partner[best], count)
        region = merged[region]
        source = merged[source]
        target = merged[target]
    yield pa.record_batch({"node": ids, "component": ids[region]})


def _relabel_regions(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    matched = rows.join(merged.withColumnRenamed("node", column), column, "left")
    return matched.withColumn(column, F.coalesce("component", column)).drop("component")
