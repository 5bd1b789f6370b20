"""Nearest-neighbour search must keep its candidate set small regardless of the map's shape."""

import math
import random

from dwellmap.primitives import nearest
from tests.support import assert_same_rows, make_df

POINTS_DDL = "id bigint, kind string, x double, y double"


def test_knn_ranks_few_cells_per_query_on_elongated_map(spark, monkeypatch):
    rng = random.Random(4)
    points = [
        (n, "kiosk", rng.uniform(0, 10**6), rng.uniform(0, 10**3)) for n in range(4050)
    ]
    queries, targets = points[:50], points[50:]
    pair_counts = []
    original_promising = nearest._promising

    def spy_promising(pairs_df, count):
        pair_counts.append(pairs_df.count())
        return original_promising(pairs_df, count)

    monkeypatch.setattr(nearest, "_promising", spy_promising)
    result_df = nearest.find_k_nearest(
        make_df(spark, POINTS_DDL, queries), make_df(spark, POINTS_DDL, targets), 3
    )
    expected = []
    for query in queries:
        closest = sorted(
            (math.dist(query[2:], target[2:]), target[0]) for target in targets
        )[:3]
        expected += [
            (query[0], rank, target, distance)
            for rank, (distance, target) in enumerate(closest, 1)
        ]
    assert_same_rows(result_df, expected)
    assert max(pair_counts) < 20 * len(queries)
