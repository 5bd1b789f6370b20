"""Remove byte ranges from texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.arrays import (
    build_keyed_batch,
    build_list_array,
    flatten_struct_lists,
    segment_sums,
    iter_text_chunks,
)
from dwellmap.llm.frames import ROW_KEY, ROW_KEY_DDL, join_on_row_key, settle

_RESULT_DDL = f"""{ROW_KEY_DDL}, n_bytes bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, kept binary"""


def remove_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the byte ranges [``start``, ``end``) from each text. Ranges may overlap.

    The result has ``n_bytes``, ``n_removed``, the merged ``removed`` ranges and the ``kept`` bytes.
    Only distinct ranges are collected per row, so their number is bounded by the text length.
    """
    ranges_by_row = ranges.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(struct(start, end)) AS ranges")
    )
    return join_on_row_key(texts, settle(ranges_by_row)).mapInArrow(
        _remove_ranges_from_batches, _RESULT_DDL
    )


def _remove_ranges_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        rows, starts, ends = flatten_struct_lists(chunk["ranges"])
        coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(coverage_deltas, texts.bounds[rows] + starts, np.int32(1))
        np.add.at(coverage_deltas, texts.bounds[rows] + ends, np.int32(-1))
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

        starts, ends = texts.runs(is_removed)
        range_offsets = np.searchsorted(starts, texts.bounds)
        row_starts = texts.bounds[texts.rows_at(starts)]
        merged_ranges = pa.StructArray.from_arrays(
            [starts - row_starts, ends - row_starts], ["start", "end"]
        )
        n_removed = segment_sums(ends - starts, range_offsets)
        kept_offsets = texts.bounds - np.append(0, np.cumsum(n_removed))
        buffers = [
            None,
            *map(
                pa.py_buffer, (kept_offsets.astype(np.int32), texts.data[~is_removed])
            ),
        ]
        yield build_keyed_batch(
            chunk,
            n_bytes=np.diff(texts.bounds),
            n_removed=n_removed,
            removed=build_list_array(range_offsets, merged_ranges),
            kept=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        )
