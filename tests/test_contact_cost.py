"""Contact detection must be exact across cell boundaries while replicating few reports."""

import math
import random
import re
from collections import Counter
from itertools import combinations

from dwellmap.functions.projection import project_reports
from dwellmap.operators import contacts
from dwellmap.rules import ContactRules
from tests.metering import measure_step
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows

REPORTS_DDL = "user_id bigint, zone_id bigint, ts timestamp_ntz, longitude double, latitude double"
ISOLATED_USER_REPORTS = [(n, 1, at(n % 97), n / 777, n / 999) for n in range(10, 3010)]
CONTACT_PAIR_REPORTS = [
    (user, 1, at(15 * step), 50.0, 50.0) for user in (1, 2) for step in range(3)
]


def test_isolated_reports_are_rarely_replicated(spark):
    reports_df = make_df(
        spark, REPORTS_DDL, ISOLATED_USER_REPORTS + CONTACT_PAIR_REPORTS
    )
    metrics = measure_step(
        spark, lambda: collect_sorted_rows(contacts.encounters(reports_df))
    )
    assert metrics.result == [(1, 2, 1, 3, at(0), at(30))]
    assert metrics.rows_shuffled < 3 * len(ISOLATED_USER_REPORTS)


def test_contacts_match_brute_force_with_bounded_shuffle(spark):
    rng = random.Random(5)

    def random_degrees() -> float:
        return rng.uniform(-2e-4, 2e-4)

    # Cluster the reports around a corner shared by four blocks, and duplicate some of them.
    dense_reports = [
        (n % 9, n % 2, at(rng.randrange(150)), random_degrees(), random_degrees())
        for n in range(300)
    ]
    dense_reports += dense_reports[:40]
    expected = Counter(
        (min(a[0], b[0]), max(a[0], b[0]))
        for a, b in combinations(
            collect_sorted_rows(
                project_reports(make_df(spark, REPORTS_DDL, dense_reports))
            ),
            2,
        )
        if a[0] != b[0] and a[1] == b[1]
        if abs((a[2] - b[2]).total_seconds()) <= 450 and math.dist(a[3:], b[3:]) <= 10
    )
    reports_df = make_df(spark, REPORTS_DDL, dense_reports + ISOLATED_USER_REPORTS)
    metrics = measure_step(
        spark, lambda: contacts.find_close_contacts(reports_df).toArrow()
    )
    actual = metrics.result.select(["user_a", "user_b", "encounters"])
    assert_same_rows(actual, [(*pair, n) for pair, n in expected.items() if n >= 3])
    assert metrics.rows_shuffled < 5 * len(dense_reports + ISOLATED_USER_REPORTS)


def test_contact_groups_add_little_shuffle_overhead(spark):
    reports_df = make_df(
        spark, REPORTS_DDL, ISOLATED_USER_REPORTS + CONTACT_PAIR_REPORTS
    )
    metrics = measure_step(
        spark,
        lambda: collect_sorted_rows(
            contacts.build_contact_groups(contacts.find_close_contacts(reports_df))
        ),
    )
    assert metrics.result == [(1, 1, 2, 1), (2, 1, 2, 1)]
    assert metrics.rows_shuffled < 3 * len(ISOLATED_USER_REPORTS)


def test_dense_reports_are_counted_without_shuffling_pairs(spark):
    # Three users report 600 times each within five minutes, far more than one sighting list holds.
    dense_reports = [(n % 3, 1, at(n / 360), 50.0, 50.0) for n in range(1800)]
    reports_df = make_df(spark, REPORTS_DDL, dense_reports + ISOLATED_USER_REPORTS)
    metrics = measure_step(
        spark, lambda: collect_sorted_rows(contacts.find_close_contacts(reports_df))
    )
    expected = [(*pair, 600**2) for pair in combinations(range(3), 2)]
    assert [row[:3] for row in metrics.result] == expected
    assert metrics.rows_shuffled < 2 * len(dense_reports + ISOLATED_USER_REPORTS)


def test_encounters_in_dense_blocks_are_independent_of_sighting_list_size(
    spark, monkeypatch
):
    rng = random.Random(7)
    positions = [
        (rng.uniform(-2e-4, 2e-4), rng.uniform(-2e-4, 2e-4)) for _ in range(600)
    ]
    dense_reports = [
        (n % 9, 1, at(rng.randrange(90)), *position)
        for n, position in enumerate(positions)
    ]
    reports_df = make_df(spark, REPORTS_DDL, dense_reports + dense_reports[:40])
    expected = collect_sorted_rows(contacts.encounters(reports_df))
    monkeypatch.setattr(contacts, "_LIST_SIGHTINGS", 3)
    assert len(expected) == 36
    assert_same_rows(contacts.encounters(reports_df), expected)


def test_sighting_lists_of_skewed_user_are_not_paired_with_each_other(spark):
    skewed_reports = [(1, 1, at(n / 600_000), 50.0, 50.0) for n in range(10_000)]
    partitioned_df = contacts._partition_by_block(
        make_df(spark, REPORTS_DDL, skewed_reports + CONTACT_PAIR_REPORTS),
        ContactRules(),
    )
    sighting_lists = contacts._collect_sighting_lists(partitioned_df)
    assert (
        contacts._pair_sighting_lists(sighting_lists).count()
        < 3 * sighting_lists.count()
    )


def test_dense_reports_are_grouped_without_shuffling_pairs(spark):
    dense_reports = [(n % 30, 1, at(n / 120), 50.0, 50.0) for n in range(600)]
    reports_df = make_df(spark, REPORTS_DDL, dense_reports + ISOLATED_USER_REPORTS)
    metrics = measure_step(
        spark,
        lambda: collect_sorted_rows(
            contacts.build_contact_groups(contacts.find_close_contacts(reports_df))
        ),
    )
    assert sorted(metrics.result) == [(user, 0, 30, 29) for user in range(30)]
    assert metrics.rows_shuffled < 2 * len(dense_reports + ISOLATED_USER_REPORTS)


def test_rows_per_task_are_bounded_despite_few_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(contacts, "_TASK_REPORTS", 250, raising=False)
    reports_df = make_df(
        spark, REPORTS_DDL, ISOLATED_USER_REPORTS + CONTACT_PAIR_REPORTS
    )
    partition_ids = contacts._partition_by_block(reports_df, ContactRules()).selectExpr(
        "spark_partition_id()"
    )
    assert max(Counter(collect_sorted_rows(partition_ids)).values()) < 2 * 250
    groups = contacts.build_contact_groups(contacts.find_close_contacts(reports_df))
    assert_same_rows(groups, [(1, 1, 2, 1), (2, 1, 2, 1)])


def test_sighting_list_self_join_reuses_exchange(spark):
    dense_reports = [(n % 2, 1, at(n / 360), 50.0, 50.0) for n in range(600)]
    encounters_df = contacts.encounters(make_df(spark, REPORTS_DDL, dense_reports))
    assert [row.encounters for row in encounters_df.collect()] == [300**2]
    plan = encounters_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*sightings", plan)
