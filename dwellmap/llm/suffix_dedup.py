"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

The suffix array of a corpus does not fit in one task, but it is enough for identical byte windows
to land in the same merge group. Each window has a minimizer (``anchor``), the minimum hash of its
fixed-length substrings, which identical windows share. Windows whose minimizer occurs once are
unique. The rest are shuffled, as long segments, to their minimizer's bucket (``home``). Buckets are
hash-partitioned into merge groups of bounded size. One Spark stage builds the BWT of each shard in
a group; the next receives only these BWTs, merges them, and finds the repeated intervals from their
common prefixes.

Identical segments are deduplicated and sent once with a count. To handle skew, a hot minimizer
(``is_crowded``) is not sent to a merge group. Its distinct segments are repartitioned recursively
using minimizers of longer substrings, up to whole windows, until the skew is resolved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.llm import bwt
from dwellmap.llm.arrays import (
    RollingHash,
    TextBuffer,
    run_start_mask,
    build_keyed_batch,
    build_list_array,
    flatten_struct_lists,
    iter_text_chunks,
)
from dwellmap.llm.frames import (
    ROW_KEY,
    ROW_KEY_DDL,
    salted_join,
    join_on_row_key,
    select_keyed_texts,
    settle,
)
from dwellmap.llm.removal import remove_ranges

_WINDOWS_DDL = f"{ROW_KEY_DDL}, start int, end int"
_RUNS_DDL = f"{_WINDOWS_DDL}, anchor bigint, may_repeat boolean"
_SEGMENTS_DDL = (
    f"{_WINDOWS_DDL}, home bigint, is_crowded boolean, copies bigint, text binary"
)
_SHARDS_DDL = (
    f"merge bigint, symbols binary, strings array<struct<{ROW_KEY_DDL}, copies bigint>>"
)

_MAX_RUN_LENGTH = 512
_BUCKET_BYTES = 4096
_NARROWING_FACTOR = 12


@dataclass(frozen=True)
class MergeLayout:
    """Partitioning settings. These never affect the result.

    Each merge group holds about ``merge_bytes`` of text, split into ``shards`` shards. A minimizer
    is treated as a hot key if it occurs more than ``crowd`` times.
    """

    merge_bytes: int = 1 << 19
    shards: int = 8
    crowd: int = 128


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, layout: MergeLayout = MergeLayout()
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or fall within one text, but
    never span two texts. The result is exact and has ``n_bytes``, ``n_removed``, the ``removed``
    byte ranges and the ``kept`` bytes, which may start or end in the middle of a character.

    Null and empty texts have no bytes, texts shorter than ``min_length`` are unchanged, and long
    texts are split across merge groups. Ids do not affect matching and may be null or non-unique;
    duplicate rows count as repeats of each other. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = select_keyed_texts(docs)
    strings = texts.withColumn("copies", F.lit(1).cast("bigint"))
    windows = _find_repeated_windows(
        strings, min_length, math.ceil(min_length * 2 / 3), layout
    )
    return remove_ranges(
        texts, windows.withColumn("end", F.col("end") + min_length - 1)
    )


def _find_repeated_windows(
    strings: DataFrame, length: int, n_kmers: int, layout: MergeLayout
) -> DataFrame:
    """Return start-offset ranges of repeated windows, each with ``n_kmers`` candidate anchors."""
    # Key each segment by two hashes, like a row, so that the recursive call can treat it as one.
    segments = settle(
        _extract_candidate_segments(strings, length, n_kmers, layout).selectExpr(
            "*", "xxhash64(home, text) AS stretch_id", "xxhash64(text) AS stretch_key"
        )
    )
    key_mapping = {"stretch_id": "doc_id", "stretch_key": "row_key"}
    distinct = settle(
        segments.groupBy(*key_mapping, "home", "is_crowded", "text").agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS size"),
            F.expr("octet_length(text) AS n_bytes"),
        )
    )
    n_bytes = dict(distinct.groupBy("is_crowded").sum("n_bytes").collect())

    rekeyed = distinct.withColumnsRenamed(key_mapping)
    n_merges = max(1, math.ceil(n_bytes.get(False, 0) / layout.merge_bytes))
    repeats = _find_repeats_by_bucket(
        rekeyed.filter("NOT is_crowded"), length, n_merges, layout.shards
    )
    if True in n_bytes:
        skewed = rekeyed.filter("is_crowded").select(*ROW_KEY, "text", "copies")
        next_n_kmers = math.ceil(n_kmers / _NARROWING_FACTOR)
        repeats = repeats.union(
            _find_repeated_windows(skewed, length, next_n_kmers, layout)
        )

    merged_ranges = _merge_adjacent_ranges(repeats).toDF(*key_mapping, "found")
    segment_repeats = settle(
        merged_ranges.join(distinct.select(*key_mapping, "size"), list(key_mapping))
    )
    segment_offsets = segments.select(
        *ROW_KEY, *key_mapping, F.col("start").alias("origin")
    )
    return (
        salted_join(segment_offsets, segment_repeats, key_mapping)
        .select(*ROW_KEY, "origin", F.inline("found"))
        .selectExpr(*ROW_KEY, "origin + start AS start", "origin + end AS end")
    )


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each string's disjoint ranges into one array, merging adjacent ranges."""
    endpoints = ranges.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_list(start)) AS starts"),
        F.expr("sort_array(collect_list(end)) AS ends"),
    )
    merged = endpoints.selectExpr(
        *ROW_KEY,
        "array_except(starts, ends) AS start",
        "array_except(ends, starts) AS end",
    )
    return merged.selectExpr(*ROW_KEY, "arrays_zip(start, end)")


def _extract_candidate_segments(
    strings: DataFrame, length: int, n_kmers: int, layout: MergeLayout
) -> DataFrame:
    """Return the segments whose windows may repeat, each with the bucket its minimizers share."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, 1 << 17):
            if len(texts.data) >= length:
                yield _find_anchored_runs(chunk, texts, length, n_kmers)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            yield _merge_overlapping_runs(chunk, texts, length)

    runs = settle(strings.mapInArrow(find_runs, _RUNS_DDL))
    # Adjacent minimizers usually share their minimum location hash, which keeps segments long.
    minimizer_stats = runs.groupBy("anchor").agg(
        F.expr("count(*) AS size"),
        F.expr("bool_or(may_repeat) AS may_repeat"),
        F.expr(f"min(xxhash64(row_key, start DIV {_BUCKET_BYTES})) AS place"),
    )
    buckets = minimizer_stats.filter("size > 1 OR may_repeat").selectExpr(
        "anchor",
        "size",
        f"IF(size > {layout.crowd}, anchor, place) AS home",
        f"size > {layout.crowd} AND {n_kmers > 1} AS is_crowded",
    )
    bucketed_runs = salted_join(runs.drop("may_repeat"), settle(buckets), ["anchor"])
    runs_per_string = bucketed_runs.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_set(struct(start, end, home, is_crowded))) AS runs")
    )
    return join_on_row_key(strings, settle(runs_per_string), "inner").mapInArrow(
        extract_segments, _SEGMENTS_DDL
    )


def _find_anchored_runs(
    chunk: pa.RecordBatch, texts: TextBuffer, length: int, n_kmers: int
) -> pa.RecordBatch:
    """Find runs of consecutive windows with one minimizer, flagging those that may self-match."""
    hashes = minimizers = RollingHash(texts.data).rolling(length - n_kmers + 1)
    covered = 1
    while covered < n_kmers:
        step = min(covered, n_kmers - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    is_run_start = run_start_mask(minimizers)
    window_ends = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    splits = np.sort(
        np.concatenate([np.flatnonzero(is_run_start), texts.bounds, window_ends])
    )
    splits = splits[run_start_mask(splits)]
    # Windows within a run can only match if the minimizer slides out and an equal hash replaces it.
    replacements = np.flatnonzero(
        (hashes[: len(minimizers) - 1] == minimizers[:-1]) & ~is_run_start[1:]
    )
    may_repeat = np.diff(np.searchsorted(replacements, splits)) > 0

    rows = texts.rows_at(splits[:-1])
    n_parts = np.where(
        splits[:-1] < window_ends[rows], -(-np.diff(splits) // _MAX_RUN_LENGTH), 0
    )
    run_idx = np.repeat(np.arange(len(n_parts)), n_parts)
    starts = splits[run_idx] + _MAX_RUN_LENGTH * (
        np.arange(len(run_idx)) - (np.cumsum(n_parts) - n_parts)[run_idx]
    )
    ends = np.minimum(starts + _MAX_RUN_LENGTH, splits[run_idx + 1])
    rows = rows[run_idx]
    return build_keyed_batch(
        chunk,
        rows,
        start=(starts - texts.bounds[rows]).astype(np.int32),
        end=(ends - texts.bounds[rows]).astype(np.int32),
        anchor=minimizers[starts].view(np.int64),
        may_repeat=may_repeat[run_idx] | (chunk["copies"].to_numpy()[rows] > 1),
    )


def _merge_overlapping_runs(
    chunk: pa.RecordBatch, texts: TextBuffer, length: int
) -> pa.RecordBatch:
    """Merge runs in the same bucket whose bytes overlap into segments, and extract their text."""
    rows, starts, ends, buckets, is_skewed = flatten_struct_lists(chunk["runs"])
    is_segment_start = run_start_mask(rows, buckets) | is_skewed
    is_segment_start[1:] |= (starts[1:] - ends[:-1] >= length) | (
        ends - starts == _MAX_RUN_LENGTH
    )[:-1]
    first_idx = np.flatnonzero(is_segment_start)
    rows = rows[first_idx]
    starts = starts[first_idx]
    ends = np.maximum.reduceat(ends, first_idx)
    spans = zip(texts.bounds[rows] + starts, texts.bounds[rows] + ends + length - 1)
    return build_keyed_batch(
        chunk,
        rows,
        start=starts,
        end=ends,
        home=buckets[first_idx],
        is_crowded=is_skewed[first_idx],
        copies=chunk["copies"].take(rows),
        text=pa.array(
            [texts.data[start:end].tobytes() for start, end in spans], pa.binary()
        ),
    )


def _find_repeats_by_bucket(
    strings: DataFrame, length: int, n_merges: int, n_shards: int
) -> DataFrame:
    """Find repeated windows among strings in the same bucket."""

    def find_repeats(transforms: pa.Table) -> pa.Table:
        return _find_repeats_in_merge(transforms, length)

    partitioned = strings.selectExpr(
        f"pmod(xxhash64(home), {n_merges}) AS merge",
        f"pmod(row_key, {n_shards}) AS shard",
        *ROW_KEY,
        "copies",
        "text",
    )
    transforms = partitioned.groupBy("merge", "shard").applyInArrow(
        _build_shard_bwt, _SHARDS_DDL
    )
    return settle(transforms.groupBy("merge").applyInArrow(find_repeats, _WINDOWS_DDL))


def _build_shard_bwt(shard: pa.Table) -> pa.Table:
    symbols = bwt.transform(TextBuffer.of(shard["text"].combine_chunks()))
    strings = shard.select([*ROW_KEY, "copies"]).to_struct_array().combine_chunks()
    nullable_type = pa.struct([(field.name, field.type) for field in strings.type])
    return pa.table(
        {
            "merge": shard["merge"][:1],
            "symbols": [symbols.tobytes()],
            "strings": build_list_array(
                np.array([0, len(strings)]), strings.cast(nullable_type)
            ),
        }
    )


def _find_repeats_in_merge(shards: pa.Table, length: int) -> pa.Table:
    strings = pa.RecordBatch.from_struct_array(
        shards["strings"].combine_chunks().flatten()
    )
    transforms = [
        np.frombuffer(symbols, np.uint16) for symbols in shards["symbols"].to_pylist()
    ]
    merged = bwt.BwtMerge(transforms, length)
    string_ids, offsets = merged.locate()
    intervals = merged.interval_numbers()
    occurrences = np.bincount(intervals, strings["copies"].to_numpy()[string_ids])

    suffix_counts = np.bincount(string_ids)
    bounds = np.append(0, np.cumsum(suffix_counts))
    is_repeated = np.empty(len(string_ids), bool)
    is_window = offsets + length < suffix_counts[string_ids]
    is_repeated[bounds[string_ids] + offsets] = is_window & (occurrences > 1)[intervals]
    # Each string ends with the empty suffix, which is not a window, so no run spans two strings.
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(bounds, starts, "right") - 1
    start, end = (
        (endpoints - bounds[rows]).astype(np.int32) for endpoints in (starts, ends)
    )
    return pa.Table.from_batches(
        [build_keyed_batch(strings, rows, start=start, end=end)]
    )
