"""Find users who were repeatedly in close proximity, and the contact groups that they form."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.functions import times
from dwellmap.functions.projection import has_valid_position, projected_coordinates
from dwellmap.operators.habits import filter_complete_reports
from dwellmap.primitives import graph
from dwellmap.primitives.relational import join_null_safe, join_totals
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import ContactRules
from dwellmap.session import get_shuffle_partitions

_AXES = ("x", "y", "second")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
# The block hash comes first because it is a cheap sort key.
_BLOCK_KEY = ["block_hash", "zone_id", *(f"block_{axis}" for axis in _AXES)]
# Cells per block along each axis. Larger blocks replicate fewer cells but need more comparisons.
_BLOCK_CELLS = 8
# Cells are slightly wider than the thresholds so rounding can't put close reports two cells apart.
_CELL_SIZE_FACTOR = 1.001
# Maximum sightings per list, and lists per lane (the share of a skewed block that one task compares
# with the block's other lists).
_LIST_SIGHTINGS, _LANE_LISTS = 512, 8
# Number of reports that one task can sort into lists within a few hundred megabytes of memory.
_TASK_REPORTS = 400_000


def encounters(reports: DataFrame, rules: ContactRules = ContactRules()) -> DataFrame:
    """Count ``encounters`` (report pairs close in time and space) per user pair and zone."""
    return (
        _find_candidate_pairs(reports, rules)
        .filter(F.abs(F.col("ts") - F.col("ts_b")) <= times.seconds(rules.max_seconds))
        .filter(
            F.expr("(x - x_b) * (x - x_b) + (y - y_b) * (y - y_b)")
            <= rules.max_metres**2
        )
        .groupBy(
            F.expr("least(user_id, user_id_b) AS user_a"),
            F.expr("greatest(user_id, user_id_b) AS user_b"),
            "zone_id",
        )
        .agg(
            F.expr("sum(copies * copies_b) AS encounters"),
            F.expr("min(least(ts, ts_b)) AS first_ts"),
            F.expr("max(greatest(ts, ts_b)) AS last_ts"),
        )
    )


def find_close_contacts(
    reports: DataFrame, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Return user pairs with at least ``rules.min_encounters``, with ``user_a < user_b``."""
    return (
        encounters(reports, rules)
        .groupBy("user_a", "user_b")
        .agg(
            F.expr("sum(encounters) AS encounters"),
            F.expr("count(*) AS zones"),
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
        )
        .filter(F.col("encounters") >= rules.min_encounters)
    )


def build_contact_groups(contacts: DataFrame) -> DataFrame:
    """Group the users from ``find_close_contacts`` into connected components.

    Returns each user's ``group_id``, ``group_size`` and number of direct ``contacts``.
    """
    edges = materialize(contacts.selectExpr("user_a AS source", "user_b AS target"))
    members = graph.connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    endpoints = edges.selectExpr("explode(array(source, target)) AS user_id")
    degrees = endpoints.groupBy("user_id").agg(F.expr("count(*) AS contacts"))
    return (
        join_totals(members, group_sizes, "group_id")
        .join(degrees, "user_id")
        .select("user_id", "group_id", "group_size", "contacts")
    )


def _find_candidate_pairs(reports: DataFrame, rules: ContactRules) -> DataFrame:
    """Return each pair of different users' sightings in the same or adjacent space-time cells once.

    Cell sizes match the thresholds, so dense areas yield about four candidates per encounter. Pairs
    are exploded from two arrays in one row, so they can be filtered and counted without a shuffle.
    """
    is_adjacent_sql = " AND ".join(
        f"abs(a.{cell} - b.{cell}) <= 1" for cell in _CELL_COLUMNS
    )
    fields = ("user_id", "ts", "x", "y", "copies")
    return (
        _pair_sighting_lists(
            _collect_sighting_lists(_partition_by_block(reports, rules))
        )
        .selectExpr(
            "zone_id", "is_same", "others", "posexplode(sightings) AS (a_no, a)"
        )
        .selectExpr(
            "zone_id", "is_same", "a_no", "a", "posexplode(others) AS (b_no, b)"
        )
        .filter(
            f"(a_no < b_no OR NOT is_same) AND {is_adjacent_sql} AND a.user_id != b.user_id"
        )
        # Deduplicate across blocks: only the block owning the later cell on each axis emits a pair.
        .filter("(a.lent & b.lent) = 0")
        .selectExpr(
            "zone_id", *(f"a.{f}" for f in fields), *(f"b.{f} AS {f}_b" for f in fields)
        )
    )


def _partition_by_block(reports: DataFrame, rules: ContactRules) -> DataFrame:
    """Partition reports by block, replicating each block's last cells into the following blocks.

    ``lent`` is a bitmask of the axes along which a row was replicated. This is the only shuffle of
    all reports, so it carries only raw columns; positions, cells and blocks are derived afterwards.
    The partition count is raised if the session's partitions would be too large to sort in memory.
    """
    coordinates = {**projected_coordinates(), "second": times.second_index("ts")}
    thresholds = (rules.max_metres, rules.max_metres, rules.max_seconds)
    cells = [
        F.floor(coordinates[axis] / (_CELL_SIZE_FACTOR * max(threshold, 1)))
        for axis, threshold in zip(_AXES, thresholds)
    ]
    raw_columns = ["user_id", "zone_id", "ts", "longitude", "latitude"]
    replicated = (
        filter_complete_reports(reports)
        .filter(has_valid_position())
        .select(*raw_columns, F.lit(0).alias("lent"))
    )
    replica_mask, block_indices = F.col("lent"), []
    for bit, cell in enumerate(cells):
        is_last_cell = F.pmod(cell, F.lit(_BLOCK_CELLS)) == _BLOCK_CELLS - 1
        masks = F.when(
            is_last_cell, F.array(replica_mask, replica_mask + 2**bit)
        ).otherwise(F.array(replica_mask))
        replicated = replicated.select(*raw_columns, F.explode(masks).alias("lent"))
        block_indices.append(
            F.floor(cell / _BLOCK_CELLS) + F.getbit(replica_mask, F.lit(bit))
        )
    block_key = [
        F.xxhash64("zone_id", *block_indices),
        F.col("zone_id"),
        *block_indices,
    ]
    derived_columns = {
        **coordinates,
        **dict(zip(_CELL_COLUMNS + _BLOCK_KEY, cells + block_key, strict=True)),
    }
    # Aliasing a column to itself would prevent exchange reuse between the consumers of the lists.
    del derived_columns["zone_id"]
    num_partitions = math.ceil(reports.count() / _TASK_REPORTS)
    if num_partitions > get_shuffle_partitions(reports.sparkSession):
        return replicated.repartition(num_partitions, block_key[0]).withColumns(
            derived_columns
        )
    return replicated.repartition(block_key[0]).withColumns(derived_columns)


def _collect_sighting_lists(partitioned_reports: DataFrame) -> DataFrame:
    """Collect the ``sightings`` of each multi-user block into lists of bounded length.

    Most blocks have a single user and are dropped before aggregation. The same step sets
    ``is_crowded`` on blocks whose reports could fill more than one list. Each list carries min/max
    statistics for its cells and user ids, and sorting keeps these ranges narrow in dense blocks.
    """
    block_columns = [*_BLOCK_KEY, "is_crowded"]
    sighting_columns = [*_CELL_COLUMNS, "user_id", "ts", "x", "y", "lent"]
    block_window = Window.partitionBy(_BLOCK_KEY[0])
    ordered_window = Window.partitionBy(*block_columns).orderBy(*sighting_columns)
    min_max_exprs = (
        f"{agg}({c}) AS {agg}_{c}"
        for c in (*_CELL_COLUMNS, "user_id")
        for agg in ("min", "max")
    )
    return (
        partitioned_reports.select(
            *(*_BLOCK_KEY, *sighting_columns),
            (F.count("*").over(block_window) > _LIST_SIGHTINGS).alias("is_crowded"),
            (
                F.min("user_id").over(block_window)
                < F.max("user_id").over(block_window)
            ).alias("is_shared"),
        )
        .filter("is_shared")
        .groupBy(*block_columns, *sighting_columns)
        .agg(F.expr("count(*) AS copies"))
        .withColumn(
            "list_no", F.ceil(F.row_number().over(ordered_window) / _LIST_SIGHTINGS)
        )
        .groupBy(*block_columns, "list_no")
        .agg(
            F.collect_list(F.struct(*sighting_columns, "copies")).alias("sightings"),
            *map(F.expr, min_max_exprs),
        )
    )


def _pair_sighting_lists(sighting_lists: DataFrame) -> DataFrame:
    """Pair each list's ``sightings`` with candidate ``others``; ``is_same`` marks self-pairs.

    Only the lists of crowded blocks are shuffled again, salted by ``lane`` to spread each skewed
    block over several tasks. Pairs of distinct lists are pruned if their cell ranges are too far
    apart, or if both contain only the same user, as when one device floods a location.
    """
    crowded_lists = sighting_lists.filter("is_crowded").repartition(
        *_BLOCK_KEY, "list_no"
    )
    list_struct_sql = f"struct({', '.join(name for name in sighting_lists.columns if name not in _BLOCK_KEY)})"
    lane_sql = f"ceil(list_no / {_LANE_LISTS})"
    left = crowded_lists.selectExpr(
        *_BLOCK_KEY, f"{list_struct_sql} AS a", f"explode(array({lane_sql})) AS lane"
    )
    right = crowded_lists.selectExpr(
        *_BLOCK_KEY,
        f"{list_struct_sql} AS b",
        f"explode(sequence(1, {lane_sql})) AS lane",
    )
    adjacency_conditions = (
        f"greatest(a.min_{c}, b.min_{c}) <= least(a.max_{c}, b.max_{c}) + 1"
        for c in _CELL_COLUMNS
    )
    # Use a null-safe join: pushed-down null filters would prevent exchange reuse between its sides.
    cross_pairs = (
        join_null_safe(left, right.hint("merge"), [*_BLOCK_KEY, "lane"], "inner")
        .filter(f"a.list_no < b.list_no AND {' AND '.join(adjacency_conditions)}")
        .filter(
            "least(a.min_user_id, b.min_user_id) < greatest(a.max_user_id, b.max_user_id)"
        )
        .selectExpr(
            "zone_id", "a.sightings", "b.sightings AS others", "false AS is_same"
        )
    )
    self_pairs = sighting_lists.selectExpr(
        "zone_id", "sightings", "sightings AS others", "true AS is_same"
    )
    return self_pairs.unionByName(cross_pairs)
