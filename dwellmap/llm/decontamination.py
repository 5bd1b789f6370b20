"""Detect documents that contain benchmark items, even if fragmented or reordered.

Documents and items are joined on *seeds*, token n-grams of the minimum tile length. Greedy string
tiling runs only on candidate pairs that share enough seeds to reach the threshold; no other pair
could reach it. Only the texts of candidate pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.llm.arrays import (
    RollingHash,
    TextBuffer,
    run_start_mask,
    build_keyed_batch,
    build_list_array,
    iter_text_chunks,
)
from dwellmap.llm.frames import (
    ROW_KEY,
    ROW_KEY_DDL,
    salted_join,
    join_on_row_key,
    prefilter_documents,
    settle,
    select_utf8_texts,
)
from dwellmap.llm.tiling import greedy_string_tiling

_ITEMS_DDL = f"{ROW_KEY_DDL}, tokens array<bigint>, seeds array<bigint>"
_MATCHES_DDL = (
    f"{ROW_KEY_DDL}, item_id bigint, n_tiles int, covered int, item_tokens int"
)

# The seed bitmap has one bit per slot and is capped at 16 MB regardless of benchmark size.
_SLOTS_PER_SEED, _MOST_SLOTS = 2048, 1 << 27
_ITEMS_PER_PARTITION = 1000


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds: tiles of ``min_match`` or more tokens must cover ``min_coverage`` of an item.

    A few common words can make up half of a short item, so at least ``min_tokens`` tokens must be
    covered, or the whole item if it is shorter. An item under ``min_match`` tokens is a single tile.

    A seed shared by more than ``stock_items`` items is a frequent seed. It is excluded from the join
    unless frequent seeds alone could cover an item, which saves work without affecting the result.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    stock_items: int = 8
    min_tokens: int = 10

    def needed(self, n_tokens_sql: str) -> str:
        """Return a SQL expression for the number of an item's tokens that must be covered."""
        min_covered_sql = f"int(ceil({self.min_coverage}BD * {n_tokens_sql}))"
        return f"least(greatest({min_covered_sql}, {self.min_tokens}), {n_tokens_sql})"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Flag each row that is ``contaminated`` by ``benchmark`` and report its best match.

    ``n_items`` is the number of matching items. ``item_id`` and ``coverage`` describe the item with
    the highest coverage (lowest id on ties), and are null and 0 for a clean row. Tokens are
    lowercased alphanumeric runs, or single characters in scripts written without spaces.

    Null and empty texts are clean, and long texts are searched in full. Items with no tokens,
    including null ones, match nothing. Ids may be null or non-unique; duplicate rows get the same
    result and duplicate items count once. Other columns are ignored. Empty ``docs`` gives empty
    output, and with an empty ``benchmark`` every row is clean.
    """
    matches_df = find_benchmark_matches(docs, benchmark, config)
    best_match_df = matches_df.groupBy(*ROW_KEY).agg(
        F.expr("count(*) AS n_items"),
        F.expr("min(struct(-coverage, item_id)).item_id AS item_id"),
        F.expr("max(coverage) AS coverage"),
    )
    return join_on_row_key(
        select_utf8_texts(docs).drop("text"), best_match_df
    ).selectExpr(
        *ROW_KEY,
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each distinct matching (row, ``item_id``) pair, with ``n_tiles`` and ``coverage``."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            tokens, bounds = _hash_tokens(chunk_texts)
            seed_lengths = np.repeat(
                np.minimum(np.diff(bounds), config.min_match), np.diff(bounds)
            )
            seeds, starts = _hash_seeds(tokens, bounds, seed_lengths)
            yield build_keyed_batch(
                chunk,
                tokens=build_list_array(bounds, tokens.view(np.int64)),
                seeds=build_list_array(np.searchsorted(starts, bounds), seeds),
            )

    def compute_coverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            yield _compute_pair_coverage(chunk, chunk_texts, config.min_match)

    item_texts_df = select_utf8_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    items_df = settle(
        item_texts_df.mapInArrow(tokenize_items, _ITEMS_DDL).selectExpr(
            "doc_id AS item_id",
            "row_key AS item_key",
            "tokens",
            "seeds",
            f"{config.needed('size(tokens)')} AS needed",
        )
    )
    seed_lengths_df = items_df.filter("needed > 0").selectExpr(
        f"least(size(tokens), {config.min_match}) AS n"
    )
    counts_by_length = dict(seed_lengths_df.groupBy("n").count().collect())
    item_seeds_df = settle(_build_item_seeds(items_df, config))
    candidates_df = settle(
        _find_candidate_pairs(
            select_utf8_texts(docs), item_seeds_df, sorted(counts_by_length)
        )
    )
    candidate_counts_df = candidates_df.groupBy("item_key").agg(
        F.expr("count(*) AS size")
    )
    candidate_items_df = settle(
        items_df.select("item_key", "item_id", "tokens").join(
            candidate_counts_df, "item_key"
        )
    )
    # Tokenize each text once for all its items; bucket them if the benchmark won't fit in one row.
    bucket = F.expr(
        f"pmod(item_key, {sum(counts_by_length.values()) // _ITEMS_PER_PARTITION + 1}) AS lane"
    )
    items_per_doc_df = (
        salted_join(candidates_df, candidate_items_df, ["item_key"])
        .groupBy(*ROW_KEY, bucket)
        .agg(F.expr("collect_list(struct(item_id, tokens)) AS items"))
    )
    candidate_docs_df, _ = prefilter_documents(docs, candidates_df)
    tiled_df = join_on_row_key(
        select_utf8_texts(candidate_docs_df), items_per_doc_df, "inner"
    ).mapInArrow(compute_coverage, _MATCHES_DDL)
    matches_df = tiled_df.filter(
        f"covered > 0 AND covered >= {config.needed('item_tokens')}"
    )
    coverage_sql = "covered / item_tokens AS coverage"
    return settle(
        matches_df.selectExpr(*ROW_KEY, "item_id", "n_tiles", coverage_sql).distinct()
    )


def _build_item_seeds(items_df: DataFrame, config: TilingConfig) -> DataFrame:
    """Return the seeds to join on, with the tokens each can cover and the count its item needs."""
    seeds_df = items_df.select(
        "item_key", "needed", F.posexplode("seeds").alias("place", "seed")
    )
    seed_counts_df = seeds_df.groupBy("seed").agg(
        F.expr("count(DISTINCT item_key) AS size")
    )
    frequent_seeds_df = settle(seed_counts_df.filter(f"size > {config.stock_items}"))
    flagged_df = salted_join(seeds_df, frequent_seeds_df, ["seed"], "left")

    is_frequent = F.col("size").isNotNull()
    item_window = Window.partitionBy("item_key")
    preceding_window = item_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stride = F.col("place") - F.max(F.when(is_frequent, F.col("place"))).over(
        preceding_window
    )
    newly_covered = F.when(
        is_frequent, F.least(stride, F.lit(config.min_match))
    ).otherwise(0)
    return (
        flagged_df.withColumn("newly_covered", newly_covered)
        .withColumn(
            "lacking", F.col("needed") - F.sum("newly_covered").over(item_window)
        )
        .filter(~is_frequent | (F.col("lacking") <= 0))
        .groupBy(
            "item_key", "seed", F.expr("IF(lacking > 0, lacking, needed) AS needed")
        )
        .agg(F.expr(f"count(*) * {config.min_match} AS reach"))
    )


def _find_candidate_pairs(
    texts_df: DataFrame, item_seeds_df: DataFrame, seed_lengths: list[int]
) -> DataFrame:
    """Return the (row, item) pairs whose shared seeds could meet the item's coverage threshold."""
    n_slots = min(
        1 << (max(item_seeds_df.count(), 1) * _SLOTS_PER_SEED).bit_length(), _MOST_SLOTS
    )
    bitmap = _build_seed_bitmap(item_seeds_df, n_slots)

    def prefilter_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            tokens, bounds = _hash_tokens(chunk_texts)
            for length in seed_lengths:
                seeds, starts = _hash_seeds(
                    tokens, bounds, np.full(len(tokens), length)
                )
                hits = np.flatnonzero(
                    bitmap[(seeds & n_slots - 1) >> 6] >> (seeds & 63) & 1
                )
                hits = hits[np.argsort(seeds[hits], kind="stable")]
                seeds = seeds[hits]
                rows = np.searchsorted(bounds, starts[hits], "right") - 1
                is_first = run_start_mask(seeds, rows)
                yield build_keyed_batch(chunk, rows[is_first], seed=seeds[is_first])

    doc_seeds_df = settle(
        texts_df.mapInArrow(prefilter_seeds, f"{ROW_KEY_DDL}, seed bigint")
    )
    seed_counts_df = doc_seeds_df.groupBy("seed").agg(F.expr("count(*) AS size"))
    shared_seeds_df = salted_join(
        doc_seeds_df, settle(item_seeds_df.join(seed_counts_df, "seed")), ["seed"]
    )
    max_coverage_df = shared_seeds_df.groupBy(*ROW_KEY, "item_key", "needed").agg(
        F.expr("sum(reach) AS reach")
    )
    return max_coverage_df.filter("reach >= needed").select(*ROW_KEY, "item_key")


def _build_seed_bitmap(item_seeds_df: DataFrame, n_slots: int) -> np.ndarray:
    """Build a bitmap with one bit per slot, set if any benchmark seed hashes to that slot."""
    words_df = item_seeds_df.groupBy(
        F.expr(f"shiftright(seed & {n_slots - 1}, 6) AS word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
    nonzero_words = words_df.toArrow()
    bitmap = np.zeros(n_slots // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _hash_tokens(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens, and each row's bounds in that array."""
    lowercased = texts.lower()
    starts, ends = lowercased.words()
    return RollingHash(lowercased.data).of(starts, ends), np.searchsorted(
        starts, lowercased.bounds
    )


def _hash_seeds(
    tokens: np.ndarray, bounds: np.ndarray, seed_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and starts of the n-grams within each row, given a length per token."""
    row_ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(tokens)) + seed_lengths <= row_ends)
    return (
        RollingHash(tokens).of(starts, starts + seed_lengths[starts]).view(np.int64),
        starts,
    )


def _compute_pair_coverage(
    chunk: pa.RecordBatch, texts: TextBuffer, min_match: int
) -> pa.RecordBatch:
    tokens, bounds = _hash_tokens(texts)
    rows = np.repeat(np.arange(len(chunk)), chunk["items"].value_lengths())
    item_ids, item_tokens = chunk["items"].flatten().flatten()
    patterns = (item.values.to_numpy().view(np.uint64) for item in item_tokens)
    tilings = [
        greedy_string_tiling(
            pattern, tokens[bounds[row] : bounds[row + 1]], min(min_match, len(pattern))
        )
        for pattern, row in zip(patterns, rows)
    ]
    return build_keyed_batch(
        chunk,
        rows,
        item_id=item_ids,
        n_tiles=pa.array(map(len, tilings), pa.int32()),
        covered=pa.array(
            [sum(tile.length for tile in tiles) for tiles in tilings], pa.int32()
        ),
        item_tokens=item_tokens.value_lengths(),
    )
