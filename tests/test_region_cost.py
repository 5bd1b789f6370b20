"""Merging towns into a hub one at a time must not trigger a Spark job per town."""

import random

from dwellmap.models import regions
from tests.support import assert_same_rows, make_df, collect_sorted_rows

FLOWS_DDL = "source bigint, target bigint, weight bigint"


def test_many_towns_merge_into_hub_in_few_distributed_passes(spark, monkeypatch):
    pass_results = []
    original_mergers = regions._mergers

    def mergers_spy(*args):
        pass_results.append(original_mergers(*args))
        assert len(pass_results) <= 4
        return pass_results[-1]

    monkeypatch.setattr(regions, "_mergers", mergers_spy)
    towns = range(10, 2010, 10)
    flows = [edge for town in towns for edge in ((town, town + 1, 10), (town, 1, 1))]
    # After merging n towns, the hub's containment is 22n / (200 + 21n), above 0.7 for n >= 20.
    merged = [(town + n, 1, 41) for town in towns[:20] for n in (0, 1)]
    unmerged = [(town + n, town, 2) for town in towns[20:] for n in (0, 1)]
    actual = regions.build_mobility_regions(make_df(spark, FLOWS_DDL, flows))
    assert_same_rows(actual.drop("containment"), [(1, 1, 41), *merged, *unmerged])


def test_single_task_passes_match_distributed_passes(spark, monkeypatch):
    calls = []
    original_last_passes = regions._last_passes

    def last_passes_spy(*args):
        calls.append(args)
        return original_last_passes(*args)

    monkeypatch.setattr(regions, "_last_passes", last_passes_spy)
    rng = random.Random(0)
    towns = range(-100, 100, 10)
    flows = [(town, town + 1, 10) for town in towns]
    flows += [
        (town, hub, rng.randint(1, 3)) for town in towns for hub in (5, 2**62 + 1)
    ]
    flows += [(*rng.sample(towns, 2), 1) for _ in range(6)]
    flows_df = make_df(spark, FLOWS_DDL, flows)
    single_task_rows = collect_sorted_rows(regions.build_mobility_regions(flows_df))
    monkeypatch.setattr(regions, "_TIES_IN_TASK", 0)
    assert_same_rows(regions.build_mobility_regions(flows_df), single_task_rows)
    assert len(calls) == 1
