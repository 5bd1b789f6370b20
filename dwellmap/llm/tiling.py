"""Greedy string tiling with running Karp-Rabin fingerprints.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993). Tiles
match ranges of two sequences one-to-one, longest first and regardless of position, so a passage is
detected even if its parts have been reordered.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from dwellmap.llm.arrays import RollingHash


class Tile(NamedTuple):
    """A pair of matching ranges in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._fingerprints = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and fingerprints of unmarked windows of ``length`` tokens."""
        marked_before = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts, self._fingerprints.rolling(length)[starts]


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile unmarked matches of at least ``min_match`` tokens, longest first, then earliest."""
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)

    def has_no_match(length: int) -> bool:
        pattern_hashes = pattern_seq.free_windows(length)[1]
        text_hashes = text_seq.free_windows(length)[1]
        return set(pattern_hashes.tolist()).isdisjoint(text_hashes.tolist())

    tiles: list[Tile] = []
    lengths = range(min_match, min(len(pattern), len(text)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        tiles += _mark_matches(pattern_seq, text_seq, lengths[-1])
        lengths = range(
            min_match, min(lengths[-1], np.count_nonzero(~pattern_seq.marked) + 1)
        )
    return tiles


def _mark_matches(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    tiles = []
    starts, fingerprints = pattern.free_windows(length)
    text_starts, text_fingerprints = text.free_windows(length)
    is_candidate = np.isin(fingerprints, text_fingerprints)
    for start, fingerprint in zip(
        starts[is_candidate].tolist(), fingerprints[is_candidate]
    ):
        pattern_span = slice(start, start + length)
        if pattern.marked[pattern_span].any():
            continue
        for text_start in text_starts[text_fingerprints == fingerprint].tolist():
            text_span = slice(text_start, text_start + length)
            if (
                not text.marked[text_span].any()
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
