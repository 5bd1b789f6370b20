import random
from itertools import pairwise

import numpy as np
import pytest

from dwellmap.primitives import graph
from dwellmap.primitives.relational import with_new_ids
from dwellmap.queries import reports, reports_sql
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

EDGES_DDL = "source bigint, target bigint"


def compute_hop_distances(start, edges):
    hops, frontier = {start: 0}, [start]
    for node in frontier:
        for target in (b for a, b in edges if a == node and b not in hops):
            hops[target] = hops[node] + 1
            frontier.append(target)
    return hops


def exact_pagerank(weighted_edges):
    nodes = sorted({node for edge in weighted_edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight, *_ in weighted_edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition, 1024)[0].tolist()))


def test_duplicate_edges_across_partitions_contract_to_one_star_per_component(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300, 400), 40)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [
        *pairwise(chain)
    ]
    undirected = edges + [edge[::-1] for edge in edges]
    component_ids = {
        node: min(compute_hop_distances(node, undirected)) for node, _ in undirected
    }
    assert_same_rows(
        graph.contract_to_stars(make_df(spark, EDGES_DDL, undirected).repartition(7)),
        [(node, centre) for node, centre in component_ids.items() if node != centre],
    )


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 150)
    graphs = {
        "chain": [*zip(chain, chain[1:70]), *zip(chain[70:], chain[71:]), (5, 5)],
        "star": [(50, n) for n in range(40)] * 2
        + [(2**62, 2**62 + 1), (2**62 + 1, 2**62)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    assert_same_rows(
        graph.connected_components(
            make_df(spark, f"name string, {EDGES_DDL}", rows).repartition(6), ["name"]
        ),
        [
            (
                name,
                node,
                min(
                    compute_hop_distances(node, edges + [edge[::-1] for edge in edges])
                ),
            )
            for name, edges in graphs.items()
            for node in {endpoint for a, b in edges if a != b for endpoint in (a, b)}
        ],
    )


def test_shortest_paths_and_reachability_with_cycle_and_shortcut(spark):
    edges = [*zip(range(12), range(1, 13)), (12, 4), (2, 7), (2, 7), (20, 3)]
    edges_df = make_df(spark, EDGES_DDL, edges)
    assert_same_rows(
        graph.shortest_paths(edges_df),
        [
            (a, b, hops)
            for a in range(21)
            for b, hops in compute_hop_distances(a, edges).items()
            if hops
        ],
    )
    reachable_df = graph.find_reachable_nodes(
        edges_df, make_df(spark, "source bigint", [(9,)])
    )
    assert_same_rows(
        reachable_df, [(node,) for node in compute_hop_distances(9, edges)]
    )


def test_page_rank_converges_with_cycles_and_dangling_nodes(spark):
    rng = random.Random(2)
    edges = [
        (n, rng.randrange(n + 1, 31), rng.randint(1, 9))
        for n in range(30)
        for _ in range(2)
    ]
    edges += [(30, 28, 1), (30, 31, 99)]
    ranks_df = graph.page_rank(make_df(spark, f"{EDGES_DDL}, weight bigint", edges))
    assert_same_rows(ranks_df, exact_pagerank(edges).items())


def test_flow_rank_matches_exact_pagerank(spark, town):
    flows = collect_sorted_rows(run_sql(town, reports_sql.ZONE_FLOWS_SQL))
    assert_same_rows(reports.zone_flow_rank(spark, town), exact_pagerank(flows).items())


@pytest.mark.parametrize("count", [0, 1, 500])
def test_new_ids_have_no_gaps_or_duplicates(spark, count):
    numbered_df = with_new_ids(spark.range(count), "number", after=2**40, key=["id"])
    assert_same_rows(
        numbered_df.select("number"), [(2**40 + n + 1,) for n in range(count)]
    )
