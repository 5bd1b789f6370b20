"""Deduplicate passages across a corpus by hashing spans of consecutive sentences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.arrays import (
    TextBuffer,
    run_start_mask,
    build_keyed_batch,
    iter_text_chunks,
)
from dwellmap.llm.frames import ROW_KEY_DDL, salted_join, select_keyed_texts, settle
from dwellmap.llm.removal import remove_ranges

_DIGEST_COLUMNS = ["high", "low"]
_SPANS_DDL = (
    f"{ROW_KEY_DDL}, start int, end int, high bigint, low bigint, is_echo boolean"
)


@dataclass(frozen=True)
class SpanRules:
    """Settings that define which windows of consecutive sentences count as spans.

    Every window of ``sentences`` sentences is a span. A window shorter than ``min_bytes`` could
    repeat by chance, so it is extended to that length, once forwards and once backwards. A window
    with fewer sentences is also a span if it has at least ``long_bytes``. Both thresholds count
    non-whitespace UTF-8 bytes, which works for any writing system.
    """

    sentences: int = 3
    min_bytes: int = 100
    long_bytes: int = 200


def remove_repeated_spans(
    docs: DataFrame, config: SpanRules = SpanRules()
) -> DataFrame:
    """Remove duplicate spans from each row's ``text``, keeping the first occurrence in the corpus.

    Spans are compared by 128 bits of the SHA-256 of their non-whitespace bytes, and ordered by id
    and position. A sentence is removed together with its trailing whitespace. The result also has
    ``n_bytes``, ``n_removed`` and the ``removed`` byte ranges.

    Null and empty texts are returned as empty, texts too short for a span are unchanged, and long
    texts are not truncated. Null ids sort last. Rows that tie for the lowest id, such as duplicate
    rows, all keep the span. Other columns are ignored, and empty input produces empty output.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            yield _hash_spans(chunk, chunk_texts, config)

    texts = select_keyed_texts(docs)
    spans = settle(texts.mapInArrow(hash_spans, _SPANS_DDL))
    span_counts = spans.groupBy(*_DIGEST_COLUMNS).agg(
        F.expr("count(*) AS size"), F.expr("min(doc_id) AS first_id")
    )
    duplicate_spans = salted_join(
        spans, settle(span_counts.filter("size > 1")), _DIGEST_COLUMNS
    )
    result = remove_ranges(
        texts, duplicate_spans.filter("is_echo OR NOT doc_id <=> first_id")
    )
    return result.withColumn("text", F.col("kept").cast("string")).drop("kept")


def _hash_spans(
    chunk: pa.RecordBatch, texts: TextBuffer, config: SpanRules
) -> pa.RecordBatch:
    """Hash the spans in a chunk. ``is_echo`` flags repeats of an earlier span in the same text."""
    starts, ends = texts.sentences()
    is_non_space = ~texts.is_space()
    sentence_rows = texts.rows_at(starts)
    sentence_offsets = np.append(starts, len(is_non_space))
    stripped_offsets = sentence_offsets - np.searchsorted(
        np.flatnonzero(~is_non_space), sentence_offsets
    )
    span_starts, span_ends = _find_span_bounds(sentence_rows, stripped_offsets, config)

    stripped_text = texts.data[is_non_space].tobytes()
    byte_ranges = zip(
        stripped_offsets[span_starts].tolist(), stripped_offsets[span_ends].tolist()
    )
    digests = b"".join(
        [
            hashlib.sha256(stripped_text[start:end]).digest()
            for start, end in byte_ranges
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 4).T[:2]
    rows = sentence_rows[span_starts]
    digest_order = np.lexsort((low, high))
    is_repeat_in_doc = np.empty(len(rows), bool)
    is_repeat_in_doc[digest_order] = ~run_start_mask(
        high[digest_order], low[digest_order], rows[digest_order]
    )
    return build_keyed_batch(
        chunk,
        rows,
        start=(starts[span_starts] - texts.bounds[rows]).astype(np.int32),
        end=(ends[span_ends - 1] - texts.bounds[rows]).astype(np.int32),
        high=high,
        low=low,
        is_echo=is_repeat_in_doc,
    )


def _find_span_bounds(
    sentence_rows: np.ndarray, byte_offsets: np.ndarray, config: SpanRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end sentence index of each distinct span, in sorted order."""
    n_offsets = len(byte_offsets)
    starts = np.arange(max(n_offsets - config.sentences, 0))
    ends = starts + config.sentences
    min_ends = np.searchsorted(byte_offsets, byte_offsets[starts] + config.min_bytes)
    max_starts = (
        np.searchsorted(byte_offsets, byte_offsets[ends] - config.min_bytes, "right")
        - 1
    )
    windows = [
        (starts, np.maximum(ends, min_ends)),
        (np.minimum(starts, max_starts), ends),
    ]
    for length in range(1, config.sentences):
        long_starts = np.flatnonzero(
            byte_offsets[length:] - byte_offsets[:-length] >= config.long_bytes
        )
        windows.append((long_starts, long_starts + length))

    starts, ends = map(np.concatenate, zip(*windows))
    span_keys = np.sort((starts * n_offsets + ends)[(starts >= 0) & (ends < n_offsets)])
    starts, ends = np.divmod(span_keys[run_start_mask(span_keys)], n_offsets)
    in_same_doc = sentence_rows[starts] == sentence_rows[ends - 1]
    return starts[in_same_doc], ends[in_same_doc]
