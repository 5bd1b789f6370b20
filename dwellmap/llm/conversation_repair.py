"""Repair conversation structure so that user and assistant turns alternate.

Spark sorts the turns, flags their faults and splits each conversation into small blocks.
``edit_search`` only sees a block's shape (one letter per turn), never its text. The blocks of a long
conversation are searched in parallel for all boundary states, and only their costs are combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dwellmap.llm.edit_search import (
    EMPTY,
    ACCEPTING_STATES,
    EditCosts,
    find_best_boundary_states,
    find_min_cost_repair,
    replay_edits,
    build_transfer_table,
)
from dwellmap.llm.frames import settle
from dwellmap.primitives.relational import join_null_safe
from dwellmap.primitives.timeline import RunningAggregate, Timeline

_STEPS_DDL = (
    "array<struct<edit: string, cost: int, role: string, done: int, state: int>>"
)
_AUDIT_TRAIL_FIELDS = [
    ("conv_id", pa.int64()),
    ("audit", pa.string()),
    ("repaired_sha256", pa.string()),
]
_AUDIT_TRAIL_BATCH_SIZE = 10_000
_WHITESPACE = " \t\n\v\f\r"


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = 32
) -> DataFrame:
    """Return one row per edit in each conversation's minimum-cost repair, sequenced by ``step``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``; only a role's first letter matters.
    An ``edit`` is ``K`` (keep), ``R`` (reassign the role), ``D`` (delete) or ``I`` (insert an empty
    turn). Cost ties go to the lexicographically smallest edit sequence. Each row has its ``cost``,
    ``turn`` and ``text``, the new ``role`` (null if deleted), the original ``given_role``, whether
    the transition from the previous role ``is_illegal``, and the first matching ``fault``:

    - ``blank``: contains only ASCII whitespace. The turn is deleted.
    - ``duplicate``: an earlier turn has the same role and text. The turn is deleted.
    - ``truncated``: doesn't end in ``.``, ``!`` or ``?``. Keeping the turn incurs a penalty.

    Null roles and texts are treated as empty, and texts are compared in full. Null turn numbers
    sort first and ties are ordered by role and text, so a repeated row is a duplicate. All null ids
    form one conversation. Other columns are ignored, and empty input gives empty output.
    ``block_turns`` only controls how the work is partitioned and does not affect the result.
    """
    blocks_df = settle(_group_into_blocks(_flag_faults(turns_df, block_turns)))
    is_short = F.expr(f"block = 0 AND length(shape) < {block_turns}")
    short_df = blocks_df.where(is_short).withColumn(
        "ends", F.lit("".join(map(str, [EMPTY, *ACCEPTING_STATES])))
    )
    long_df = blocks_df.where(~is_short)
    long_df = join_null_safe(
        long_df, _solve_boundary_states(long_df, costs), ["conv_id", "block"], "inner"
    )

    def plan_edits(block_spec: str) -> list[tuple]:
        boundary_states, shape = block_spec.split(":")
        entry_state, *exit_states = map(int, boundary_states)
        return list(
            replay_edits(
                shape,
                entry_state,
                find_min_cost_repair(shape, entry_state, exit_states, costs).audit,
                costs,
            )
        )

    steps = _make_memoized_udf(plan_edits, _STEPS_DDL)(
        F.concat_ws(":", "ends", "shape")
    )
    # A block has at most one insertion per turn and two at its end.
    first_step_sql = f"block * {2 * block_turns + 2}"
    return (
        short_df.unionByName(long_df)
        .select(
            "conv_id", "block", "turns", F.posexplode(steps).alias("place", "planned")
        )
        .withColumn(
            "given", F.expr("IF(planned.edit = 'I', NULL, turns[planned.done - 1])")
        )
        .selectExpr(
            "conv_id",
            f"{first_step_sql} + place AS step",
            "planned.edit",
            "bigint(planned.cost) AS cost",
            "given.turn",
            "IF(planned.edit = 'K', given.role, planned.role) AS role",
            "coalesce(given.text, '') AS text",
            "given.role AS given_role",
            "given.is_illegal IS TRUE AS is_illegal",
            "given.fault",
        )
    )


def apply_edits(edits_df: DataFrame) -> DataFrame:
    """Return the repaired conversations. Turn numbers are increasing but not consecutive."""
    return edits_df.where("edit != 'D'").selectExpr(
        "conv_id", "step AS turn", "role", "text"
    )


def count_faults(edits_df: DataFrame) -> DataFrame:
    """Total each conversation's turn ``gaps``, faults, ``illegal`` transitions and ``cost``."""
    faults = ("blank", "duplicate", "truncated")
    return edits_df.groupBy("conv_id").agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps"),
        *(F.expr(f"count_if(fault = '{fault}') AS {fault}") for fault in faults),
        F.expr("count_if(is_illegal) AS illegal"),
        F.expr("sum(cost) AS cost"),
    )


def build_audit_trails(edits_df: DataFrame) -> DataFrame:
    """Return each conversation's edit codes as ``audit``, and the ``repaired_sha256`` of its turns.

    The digest covers the ``role:text`` lines. SHA-256 can't be computed in parallel, so each
    conversation is streamed through a single task, which keeps only the edit codes in memory.
    """
    line_sql = "IF(edit = 'D', NULL, binary(role || ':' || text)) AS line"
    lines_df = edits_df.selectExpr("conv_id", "step", "edit", line_sql).repartition(
        "conv_id"
    )
    sorted_df = lines_df.sortWithinPartitions("conv_id", "step").drop("step")
    return sorted_df.mapInArrow(
        _build_audit_trail_batches,
        "conv_id bigint, audit string, repaired_sha256 string",
    )


def _flag_faults(turns_df: DataFrame, block_turns: int) -> DataFrame:
    """Add each turn's 1-based ``position``, ``block``, ``is_illegal`` and ``fault``."""
    normalized_df = turns_df.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id",
        "CAST(turn AS BIGINT) AS turn",
        *(
            f"coalesce(CAST({name} AS STRING), '') AS {name}"
            for name in ("role", "text")
        ),
    )
    role_initial = F.expr("left(role, 1)")
    numbered_df = (
        Timeline(normalized_df, ["conv_id"], ["turn", "role", "text"])
        .with_neighbours(
            1,
            lambda window: {
                "pair": F.concat(F.lag(role_initial).over(window), role_initial)
            },
        )
        .with_running(position=RunningAggregate("sum", F.lit(1)))
        .rows.withColumn("block", F.expr(f"(position - 1) DIV {block_turns}"))
        .withColumn("digest", F.sha2("text", 256))
    )

    def is_duplicate_within(partition_col: str) -> Column:
        window = Window.partitionBy("conv_id", "role", "digest", partition_col).orderBy(
            "position"
        )
        return F.row_number().over(window) > 1

    # Compare only each block's first occurrence across blocks, so mass duplicates don't cause skew.
    last_char = F.right(F.btrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(
            F.col("copy_in").isNotNull() | is_duplicate_within("copy_in"), "duplicate"
        )
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    return (
        numbered_df.withColumn(
            "copy_in", F.when(is_duplicate_within("block"), F.col("block"))
        )
        .withColumn("fault", fault)
        .withColumn("is_illegal", F.expr("(pair NOT IN ('su', 'ua', 'au')) IS TRUE"))
    )


def _group_into_blocks(flagged_df: DataFrame) -> DataFrame:
    """Collect each block's ``turns`` in order and encode them as a ``shape`` string."""
    initial_sql = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    letter_sql = f"""CASE WHEN fault IS NULL THEN {initial_sql}
        WHEN fault = 'truncated' THEN upper({initial_sql}) ELSE 'x' END"""
    turn_sql = (
        f"struct(position, {letter_sql} AS letter, turn, role, text, fault, is_illegal)"
    )
    return (
        flagged_df.groupBy("conv_id", "block")
        .agg(F.expr(f"sort_array(collect_list({turn_sql})) AS turns"))
        .withColumn("shape", F.array_join("turns.letter", ""))
    )


def _solve_boundary_states(blocks_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return ``ends`` for each block of a long conversation: entry and exit state as two digits."""

    @F.arrow_udf("array<int>")
    def find_states(table_lists: pa.Array) -> pa.Array:
        states = (
            find_best_boundary_states(table.as_py() for table in tables.values)
            for tables in table_lists
        )
        return pa.array(states, pa.list_(pa.int32()))

    transfer_table_udf = _make_memoized_udf(
        lambda shape: build_transfer_table(shape, costs), "array<int>"
    )
    return (
        blocks_df.select("conv_id", "block", transfer_table_udf("shape").alias("costs"))
        .groupBy("conv_id")
        .agg(F.expr("sort_array(collect_list(struct(block, costs))).costs AS tables"))
        .select("conv_id", find_states("tables").alias("states"))
        .selectExpr("*", "explode(sequence(0, size(states) - 2)) AS block")
        .selectExpr(
            "conv_id", "block", "concat(states[block], states[block + 1]) AS ends"
        )
    )


def _make_memoized_udf(
    func: Callable[[str], object], return_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per distinct string in each batch."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(texts)
        return pa.array(map(func, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return F.arrow_udf(apply, return_type)


def _build_audit_trail_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_trail(conv_id: int | None, conv_rows: Iterator[tuple]) -> tuple:
        audit = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, edit, line in conv_rows:
            audit.append(ord(edit))
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        return conv_id, audit.decode(), digest.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    trails = (
        build_trail(*conversation) for conversation in groupby(rows, itemgetter(0))
    )
    for trail_batch in batched(trails, _AUDIT_TRAIL_BATCH_SIZE):
        yield pa.record_batch(list(zip(*trail_batch)), pa.schema(_AUDIT_TRAIL_FIELDS))
