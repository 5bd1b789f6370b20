"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

A BWT has one row per suffix, in sorted order, holding the symbol that precedes that suffix: the
byte value plus one, or 0 at the start of a string. Each string has a unique terminator that sorts
first, so the first rows are the strings' empty suffixes and no common prefix spans two strings.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
derives longest common prefix (LCP) lengths from its passes as in Egidi and Manzini, "Lightweight
BWT and LCP merging via the Gap algorithm" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from dwellmap.llm.arrays import TextBuffer, run_start_mask


def transform(strings: TextBuffer) -> np.ndarray:
    """Compute the BWT of one or more strings."""
    symbols = np.insert(strings.data.astype(np.uint16) + 1, strings.bounds[1:], 0)
    ranks = symbols.astype(np.int64) + len(strings)
    ranks[symbols == 0] = np.arange(len(strings))
    return symbols[_build_suffix_array(ranks) - 1]


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Sort suffixes by growing prefixes until no ties remain, packing as many ranks as fit a key."""
    suffix_array = np.arange(len(ranks))
    tied_rows = np.arange(len(ranks))
    depth = 1
    while len(tied_rows):
        rank_bits = max(int(ranks.max()).bit_length(), 8)
        suffixes = suffix_array[tied_rows]
        keys = ranks[suffixes]
        for step in range(1, 63 // rank_bits):
            keys = keys << rank_bits | ranks.take(suffixes + step * depth, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
        depth *= 63 // rank_bits
    return suffix_array


class BwtMerge:
    """The merged order of several BWTs, sorted by the first ``depth`` bytes of their suffixes.

    Rows and strings are numbered consecutively across all BWTs. ``block`` is each row's position in
    the merged order; tied rows share their lowest position. ``common`` is the LCP array: the length
    of the prefix that each position shares with the previous one, capped at ``depth``.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int) -> None:
        self.depth = depth
        self._symbols = np.concatenate(transforms)
        size = len(self._symbols)
        row_offsets = np.cumsum([0, *map(len, transforms)])
        inverse_lf = np.concatenate(
            [
                np.argsort(bwt, kind="stable") + offset
                for bwt, offset in zip(transforms, row_offsets)
            ]
        )
        self._first_symbols = self._symbols[inverse_lf]
        self._one_longer = np.empty(size, np.int32)
        self._one_longer[inverse_lf] = np.arange(size)

        self.block = np.zeros(size, np.int32)
        self.common = np.full(size, depth, np.int32)
        self.common[0] = 0
        self._block_end = np.full(size, size, np.int32)
        self._refine()

    def interval_numbers(self) -> np.ndarray:
        """Return an interval id per row, shared by rows whose first ``depth`` bytes are equal."""
        return np.cumsum(self.common < self.depth)[self.block]

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's string index and offset, using pointer jumping on the LF mapping."""
        offsets = (self._symbols != 0).astype(np.int32)
        pointers = np.where(
            offsets, self._one_longer, np.arange(len(offsets), dtype=np.int32)
        )
        while (increments := offsets.take(pointers)).any():
            offsets += increments
            pointers = pointers.take(pointers)
        string_start_rows = pointers[self._first_symbols == 0]
        string_indices = np.empty(len(pointers), np.int32)
        string_indices[string_start_rows] = np.arange(len(string_start_rows))
        return string_indices[pointers], offsets

    def _refine(self) -> None:
        """Interleave the concatenated BWTs, sorting by one more byte in each pass.

        A suffix can only move if the suffix one byte shorter moved in the previous pass. Each pass
        therefore buckets only those rows by symbol, and skips ranges that are already stable.
        """
        rows = np.argsort(self._first_symbols, kind="stable")
        first_symbols = self._first_symbols[rows]
        moved_rows, new_blocks = self._split(
            rows, run_start_mask(first_symbols) | (first_symbols == 0), 0
        )
        for lcp in range(1, self.depth):
            symbols = self._symbols.take(moved_rows)
            sort_order = np.argsort(symbols, kind="stable")[
                len(symbols) - np.count_nonzero(symbols) :
            ]
            if not len(sort_order):
                break
            rows = self._one_longer.take(moved_rows.take(sort_order))
            moved_rows, new_blocks = self._split(
                rows, run_start_mask(new_blocks.take(sort_order)), lcp
            )

    def _split(
        self, rows: np.ndarray, is_block_start: np.ndarray, lcp: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move sorted rows to the end of their blocks, splitting where ``is_block_start`` is set.

        Returns the rows whose block changed, and their new blocks.
        """
        old_blocks = self.block.take(rows)
        is_run_start = run_start_mask(old_blocks)
        run_starts = np.flatnonzero(is_run_start)
        split_starts = np.flatnonzero(is_run_start | is_block_start)
        run_ends = np.append(run_starts[1:], len(rows))
        split_ends = np.append(split_starts[1:], len(rows))
        affected_blocks = old_blocks.take(run_starts)
        run_shifts = self._block_end.take(affected_blocks) - run_ends
        split_shifts = run_shifts.take(np.cumsum(is_run_start.take(split_starts)) - 1)
        block_starts = split_starts + split_shifts

        self._block_end[affected_blocks] = run_starts + run_shifts
        self._block_end[block_starts] = split_ends + split_shifts
        self.common[block_starts[block_starts != old_blocks.take(split_starts)]] = lcp
        self.block[rows] = new_blocks = np.repeat(
            block_starts.astype(np.int32), split_ends - split_starts
        )
        moved_indices = np.flatnonzero(new_blocks != old_blocks)
        return rows.take(moved_indices), new_blocks.take(moved_indices)
