"""Graph algorithms over edge tables with ``source`` and ``target`` columns.

Every loop runs to convergence and materializes its state after each pass, so the query plan stays
short and a lost executor costs at most one pass. To limit skew, high-degree nodes only go through
partial aggregates and joins, never a window or a collected list.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize

# Pickle the task functions below by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With Spark's default of 10,000 rows per Arrow batch, a task contracts a million edges at a time.
_MAX_BUFFERED_BATCHES = 100


def find_reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``start_nodes`` and all nodes reachable from them, in a ``source`` column."""
    visited = frontier = start_nodes.select("source")
    while True:
        neighbours = edges.join(frontier, "source", "left_semi").selectExpr(
            "target AS source"
        )
        frontier = materialize(
            neighbours.distinct().join(visited, "source", "left_anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each node to every other reachable node.

    Each pass extends the longest known paths by all known paths, doubling the distance covered.
    """
    simple_edges = edges.where("source != target").select("source", "target").distinct()
    paths = materialize(simple_edges.withColumn("hops", F.lit(1)))
    max_hops = 1
    while not (longest := paths.where(f"hops = {max_hops}")).isEmpty():
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended = (
            longest.selectExpr("source", "target AS via")
            .join(suffixes, "via")
            .drop("via")
        )
        paths = materialize(
            paths.unionByName(extended.where("source != target"))
            .groupBy("source", "target")
            .agg(F.expr("min(hops) AS hops"))
        )
        max_hops *= 2
    return paths


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by the minimum node id.

    Edges are undirected, and each value of the non-null ``group_cols`` is a separate graph.
    """
    stars = contract_to_stars(edges, group_cols)
    roots = stars.selectExpr(
        *group_cols, "target AS node", "target AS component"
    ).distinct()
    return stars.selectExpr(*group_cols, "source AS node", "target AS component").union(
        roots
    )


def contract_to_stars(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return an edge to the minimum node of each connected component from all its other nodes.

    This alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every node points directly at its root. Each task first
    contracts its own edges, which resolves most components up front when the data has locality.
    """
    oriented = edges.where("source != target").selectExpr(
        *group_cols,
        "greatest(source, target) AS source",
        "least(source, target) AS target",
    )
    if group_cols:
        oriented = oriented.hint("rebalance", *group_cols)
    sorted_edges = oriented.sortWithinPartitions(*group_cols, "target")
    # Batch boundaries may differ on task retry, so materialize the output instead of shuffling it.
    stars = materialize(sorted_edges.mapInArrow(_contract_batches, oriented.schema))
    while not _is_forest_of_stars(stars, group_cols):
        stars = materialize(
            _large_star(_small_star(stars, group_cols), group_cols).distinct()
        )
    return stars


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks, linking each node to its local component's minimum node."""
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        table = pa.Table.from_batches(chunk)
        edges = table.to_pandas()
        group_cols = list(edges.columns[:-2])
        endpoints = pd.concat(
            [
                edges[group_cols].assign(source=edges[col])
                for col in ("source", "target")
            ]
        )
        nodes = endpoints.drop_duplicates().sort_values([*group_cols, "source"])
        node_indices = endpoints.groupby([*group_cols, "source"]).ngroup().to_numpy()
        roots = label_components(*np.split(node_indices, 2), len(nodes))
        nodes["target"] = nodes["source"].to_numpy()[roots]
        leaves = nodes[nodes["source"] != nodes["target"]]
        yield pa.RecordBatch.from_pandas(leaves, table.schema, preserve_index=False)


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component. Runs in memory, inside a task."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, endpoint_roots[1], endpoint_roots[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    min_neighbours = edges.groupBy(*group_cols, F.expr("source AS via")).agg(
        F.expr("min(target) AS lowest")
    )
    joined = join_totals(
        edges.withColumnRenamed("target", "via"),
        min_neighbours,
        [*group_cols, "via"],
        "left",
    )
    return joined.selectExpr(*group_cols, "source", "coalesce(lowest, via) AS target")


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(*group_cols, "source").agg(
        F.expr("min(target) AS lowest")
    )
    return join_totals(edges, min_neighbours, [*group_cols, "source"]).selectExpr(
        *group_cols, "IF(target = lowest, source, target) AS source", "lowest AS target"
    )


def _is_forest_of_stars(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    endpoints = edges.selectExpr(
        *group_cols, "stack(2, source, 1, target, 0) AS (node, leaves)"
    )
    degrees = endpoints.groupBy(*group_cols, "node").agg(
        F.expr("sum(leaves) AS leaving"), F.expr("count(*) AS links")
    )
    return degrees.where("leaving > 0 AND links > 1").isEmpty()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_pass: int = 8,
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node``, following edges in proportion to ``weight``.

    Every node starts with one unit of flow and forwards a ``damping`` fraction of its inflow along
    its edges; the ranks are the normalised totals. Each pass propagates the residual flow several
    steps, each a join and a sum, then applies the combination of those steps that leaves the least
    residual. Iteration stops when the residual can change the totals by less than ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.expr("sum(weight) AS leaving"))
    normalised_edges = join_totals(edges, out_weights, "source").selectExpr(
        "source",
        "target",
        f"{float(damping)}D * weight / leaving AS share",
        "0D AS stays",
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    # A self-loop on each node carries its previous values through the join.
    transitions = materialize(
        normalised_edges.union(nodes.selectExpr("node", "node", "0D", "1D"))
    )
    state = transitions.where("stays = 1").selectExpr(
        "source AS node", "0D AS total", "1D AS flow_0"
    )
    while True:
        for step in range(steps_per_pass):
            carried_columns = (
                F.expr(f"sum(stays * {name}) AS {name}") for name in state.columns[1:]
            )
            state = (
                transitions.join(
                    state.withColumnRenamed("node", "source").hint("merge"), "source"
                )
                .groupBy(F.expr("target AS node"))
                .agg(
                    *carried_columns,
                    F.expr(f"sum(share * flow_{step}) AS flow_{step + 1}"),
                )
            )
        state, total, residual = _accumulate_flows(materialize(state), steps_per_pass)
        if residual <= tolerance * (1 - damping) * total:
            return state.select("node", (F.col("total") / (total or 1.0)).alias("rank"))


def _accumulate_flows(
    state: DataFrame, num_steps: int
) -> tuple[DataFrame, float, float]:
    """Add a linear combination of the flows to the totals; return (state, total, residual norm).

    Adding some amount of one flow to the totals replaces it in the residual with the same amount of
    the next flow. Unit coefficients give the power method, which always converges. Least-squares
    coefficients give restarted GMRES (Saad and Schultz, 1986), which usually converges faster. The
    candidate with the smaller residual is used.
    """
    deltas = [f"(flow_{step} - flow_{step + 1})" for step in range(num_steps)]
    dot_products = (
        f"coalesce(sum({a} * {b}), 0D)" for a in deltas for b in [*deltas, "flow_0"]
    )
    normal_equations = np.reshape(
        state.selectExpr(*dot_products).first(), (num_steps, -1)
    )
    gmres_coefficients = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-13
    )[0]

    def build_update_exprs(coefficients: list[float]) -> tuple[str, str]:
        increment = " + ".join(
            f"{coef}D * flow_{step}" for step, coef in enumerate(coefficients)
        )
        decrement = " + ".join(
            f"{coef}D * {delta}" for coef, delta in zip(coefficients, deltas)
        )
        return f"total + ({increment})", f"flow_0 - ({decrement})"

    candidates = [
        build_update_exprs([1.0] * num_steps),
        build_update_exprs(gmres_coefficients.tolist()),
    ]
    sums = (
        f"array(nvl(sum(abs({flow})), 0D), nvl(sum({total}), 0D))"
        for total, flow in candidates
    )
    (residual, grand_total), (total, flow) = min(
        zip(state.selectExpr(*sums).first(), candidates)
    )
    return (
        state.selectExpr("node", f"{total} AS total", f"{flow} AS flow_0"),
        grand_total,
        residual,
    )
