"""Vectorised text processing within a task, on batches stored as one NumPy array of UTF-8 bytes.

Memory use scales with the larger of the chunk size and the longest text, not the partition size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 19

# Code point ranges as flattened (start, end) pairs. The first tuple covers Thai and Lao, Myanmar,
# Khmer, and Japanese and Chinese characters; the second covers full-width ASCII punctuation.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
)
_FULLWIDTH_PUNCTUATION_BOUNDS = (0xFF01, 0xFF10, 0xFF1A, 0xFF21)

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in a contiguous byte buffer; row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> TextBuffer:
        """Return the texts in lowercase. They must be valid UTF-8."""
        return TextBuffer.of(pc.utf8_lower(self._between(self.bounds)))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of masked bytes within each text."""
        is_first, is_last = mask.copy(), mask.copy()
        is_first[1:] &= ~mask[:-1]
        is_last[:-1] &= ~mask[1:]
        inner_bounds = self.bounds[(self.bounds > 0) & (self.bounds < len(mask))]
        is_first[inner_bounds], is_last[inner_bounds - 1] = (
            mask[inner_bounds],
            mask[inner_bounds - 1],
        )
        return np.flatnonzero(is_first), np.flatnonzero(is_last) + 1

    def split(self, split_mask: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Split the texts before each masked byte and dictionary-encode the segments.

        Return the distinct segments, each segment's dictionary index, and the row offsets.
        """
        is_boundary = np.append(split_mask, True)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(self._between(offsets))
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct_segments,
            segments.indices.to_numpy(),
            np.searchsorted(offsets, self.bounds),
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes."""
        return (self.data == 0x20) | (self.data - 0x09 < 5)

    def is_word(self) -> np.ndarray:
        """Return a mask of ASCII alphanumeric and non-ASCII bytes, excluding common punctuation."""
        data = self.data
        mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        # UTF-8 prefixes and byte widths of the Latin-1, general and CJK punctuation blocks.
        for prefix, width in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
            mask[self._find(prefix)[:, None] + np.arange(width)] = False
        return mask

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets. In scripts without spaces, each character is a word."""
        mask = self.is_word()
        lead_offsets = np.flatnonzero(self.data >> 4 == 0xE)
        byte1, byte2, byte3 = (
            self.data[lead_offsets + n].astype(np.int64) for n in range(3)
        )
        code_points = (byte1 & 0x0F) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
        unspaced_offsets, punctuation_offsets = (
            lead_offsets[np.searchsorted(range_bounds, code_points, "right") % 2 == 1]
            for range_bounds in (_UNSPACED_SCRIPT_BOUNDS, _FULLWIDTH_PUNCTUATION_BOUNDS)
        )
        mask[punctuation_offsets[:, None] + np.arange(3)] = False
        return TextBuffer(
            self.data,
            np.concatenate([self.bounds, unspaced_offsets, unspaced_offsets + 3]),
        ).runs(mask)

    def sentences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence start and end offsets, including trailing whitespace.

        A sentence ends at a line break, at ``.``, ``!`` or ``?`` followed by whitespace, or at
        their full-width forms.
        """
        data, is_space = self.data, self.is_space()
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_sentence_end = data == ord("\n")
        is_sentence_end[:-1] |= is_terminator[:-1] & is_space[1:]
        for terminator in "。！？":
            is_sentence_end[self._find(terminator.encode()) + 2] = True
        non_space_offsets = np.flatnonzero(np.append(~is_space, True))
        split_offsets = np.sort(
            np.append(np.flatnonzero(is_sentence_end) + 1, self.bounds)
        )
        starts = non_space_offsets[np.searchsorted(non_space_offsets, split_offsets)]
        starts = starts[run_start_mask(starts)][:-1]
        text_ends = self.bounds[self.rows_at(starts) + 1]
        return starts, np.minimum(np.append(starts, len(data))[1:], text_ends)

    def _find(self, pattern: bytes) -> np.ndarray:
        matches = np.flatnonzero(
            self.data[: max(len(self.data) - len(pattern) + 1, 0)] == pattern[0]
        )
        for offset, byte in enumerate(pattern[1:], 1):
            matches = matches[self.data[matches + offset] == byte]
        return matches

    def _between(self, offsets: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield batch slices with their ``text`` buffers, each within ``max_bytes`` or a single row."""
    for batch in filter(len, batches):
        bounds = TextBuffer.of(batch["text"]).bounds
        start_row = 0
        while start_row < len(batch):
            num_rows = (
                np.searchsorted(bounds, bounds[start_row] + max_bytes, "right")
                - 1
                - start_row
            )
            chunk = batch.slice(start_row, max(num_rows, 1))
            yield chunk, TextBuffer.of(chunk["text"])
            start_row += len(chunk)


def build_keyed_batch(
    chunk: pa.RecordBatch, rows: np.ndarray | None = None, **columns
) -> pa.RecordBatch:
    """Build a batch of the chunk's key columns, taken at ``rows`` if given, and ``columns``."""
    keys = {name: chunk[name] for name in ("doc_id", "row_key")}
    if rows is not None:
        keys = {name: column.take(rows) for name, column in keys.items()}
    return pa.record_batch(keys | columns)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_struct_lists(column: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into each element's row index and one array per field."""
    row_indices = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0))
    return row_indices, *(
        field.to_numpy(zero_copy_only=False) for field in column.flatten().flatten()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first element and each one that differs from its predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. The offsets must span all values."""
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(_MIX_FIRST)
    values = (values ^ values >> 27) * np.uint64(_MIX_SECOND)
    return values ^ values >> 31


class RollingHash:
    """Karp-Rabin rolling hash that fingerprints any range of a sequence in constant time.

    The 64-bit hashes depend only on the values in the range and are not cryptographically secure.
    """

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers[:-1] * values, out=self._sums[1:])
        powers *= np.uint64(pow(_BASE, -len(values), 1 << 64))
        self._shifts = powers[::-1]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return well-mixed hashes of the given ranges."""
        lengths = (ends - starts).astype(np.uint64)
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts] + lengths
        )

    def rolling(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of each sliding window in order. The size must be positive."""
        return (self._sums[window_size:] - self._sums[:-window_size]) * self._shifts[
            :-window_size
        ]
