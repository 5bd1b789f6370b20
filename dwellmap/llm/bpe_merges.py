"""Vectorized byte-pair encoding of many words, using speculation and verification.

A token sequence is a word's encoding if and only if each token encodes as itself and each adjacent
pair is *compatible*, that is, encodes as that pair (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Greedy longest matches are therefore proposed and their pairs verified with
array operations, and only words with an incompatible pair fall back to sequential merging. The same
rule lets very long words be encoded in blocks, since only each boundary pair needs an extra check.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import count, pairwise

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int32).max
_BACKTRACK_TOKENS = 4


class MergeTable:
    """BPE merge rules, given as rows of (left, right, merged) token ids in rank order.

    Working memory scales with ``block``, the number of symbols encoded at once, not word length.
    """

    def __init__(self, merges: np.ndarray, n_ids: int, block: int = 1 << 16) -> None:
        self._block = block
        left_ids, right_ids, merged_ids = merges.T.astype(np.int64)
        ranks = np.arange(len(merged_ids))
        # An odd multiplier distributes pair keys evenly across hash buckets.
        self._n_ids = n_ids = n_ids | 1
        self._made_at, self._left, self._right = np.full((3, n_ids), -1)
        self._made_at[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left_ids,
            right_ids,
        )
        max_child_ranks = np.maximum(self._made_at[left_ids], self._made_at[right_ids])
        if (self._made_at[merged_ids] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, after those of its parts"
            )

        self._pairs = pd.Index(left_ids * n_ids + right_ids)
        self._rank_of = dict(zip(self._pairs.tolist(), count()))
        self._merged = merged_ids.tolist()
        self._lengths = [1] * n_ids
        for left, right, token in merges.tolist():
            self._lengths[token] = self._lengths[left] + self._lengths[right]
        self._build_trie(
            merges.tolist(), self._compatible(left_ids, right_ids, ranks).tolist()
        )

    def encode(self, symbols: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Encode each word ``symbols[bounds[i]:bounds[i + 1]]`` as packed 32-bit token ids."""
        long_words = np.flatnonzero(np.diff(bounds) > self._block)
        block_starts = np.searchsorted(bounds, np.arange(0, bounds[-1], self._block))
        encoded: list[bytes] = []
        for start, end in pairwise(
            np.unique([*block_starts, *long_words, *long_words + 1, len(bounds) - 1])
        ):
            block_symbols = symbols[bounds[start] : bounds[end]]
            if start in long_words:
                encoded.append(self._encode_long(block_symbols))
            else:
                encoded += self._encode_block(
                    block_symbols, bounds[start : end + 1] - bounds[start]
                )
        return encoded

    def speculate(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return greedy tokens for non-empty words, per-word bounds, and failed word indices."""
        matches, match_ends = self._longest_matches(
            symbols, np.repeat(bounds[1:], np.diff(bounds))
        )
        is_start = np.zeros(len(symbols) + 1, bool)
        is_start[bounds] = True
        frontier = bounds[:-1]
        while len(frontier):
            frontier = match_ends[frontier]
            frontier = frontier[~is_start[frontier]]
            is_start[frontier] = True
        starts = np.flatnonzero(is_start[:-1])
        tokens = matches[starts]
        token_bounds = np.searchsorted(starts, bounds)

        word_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(token_bounds))
        pairs = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_compatible = self._compatible(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NO_MERGE_RANK)
        )
        return (
            tokens,
            token_bounds,
            np.flatnonzero(np.bincount(word_indices[pairs[~is_compatible]])),
        )

    def merge_exactly(self, symbols: Sequence[int]) -> list[int]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._rank_of.get
        merged_ids = self._merged
        n_ids = self._n_ids
        size = len(symbols)
        tokens = list(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [get_rank(left * n_ids + right) for left, right in pairwise(tokens)] + [
            None
        ]
        heap = [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            token = tokens[pos] = merged_ids[rank]
            tokens[removed_pos] = ranks[removed_pos] = ranks[pos] = None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if right < size:
                rank = ranks[pos] = get_rank(token * n_ids + tokens[right])
                if rank is not None:
                    heappush(heap, rank * size + pos)
            if left >= 0:
                rank = ranks[left] = get_rank(tokens[left] * n_ids + token)
                if rank is not None:
                    heappush(heap, rank * size + left)
        return [token for token in tokens if token is not None]

    def _encode_block(self, symbols: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        tokens, token_bounds, failed_words = self.speculate(symbols, bounds)
        packed_ids = tokens.astype(np.int32).tobytes()
        encoded = [
            packed_ids[start:end]
            for start, end in pairwise((4 * token_bounds).tolist())
        ]
        symbol_list = symbols.tolist()
        bounds_list = bounds.tolist()
        for index in failed_words.tolist():
            exact_tokens = self.merge_exactly(
                symbol_list[bounds_list[index] : bounds_list[index + 1]]
            )
            encoded[index] = array("i", exact_tokens).tobytes()
        return encoded

    def _encode_long(self, symbols: np.ndarray) -> bytes:
        """Encode one word in blocks, backtracking further until each boundary is compatible."""
        tokens = array("i")
        for start in range(0, len(symbols), self._block):
            end, n_backtrack = min(start + self._block, len(symbols)), _BACKTRACK_TOKENS
            while True:
                start -= sum(self._lengths[token] for token in tokens[-n_backtrack:])
                del tokens[-n_backtrack:]
                (packed_ids,) = self._encode_block(
                    symbols[start:end], np.array([0, end - start])
                )
                block_tokens = array("i", packed_ids)
                if not tokens or self._compatible(
                    *np.array([[tokens[-1]], [block_tokens[0]], [_NO_MERGE_RANK]])
                ):
                    break
                n_backtrack *= 2
            tokens += block_tokens
        return tokens.tobytes()

    def _compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check, for each pair, that no merge ranked below its limit crosses the pair's boundary.

        The merges next to the boundary are undone, latest first. A pair is incompatible if the two
        tokens that become adjacent would have merged before the merge that was just undone.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pairs = np.arange(len(left_ids))
        while len(pairs):
            ranks = self._pairs.get_indexer(left_ids * self._n_ids + right_ids)
            crosses_boundary = (ranks >= 0) & (ranks < rank_limits)
            is_compatible[pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._made_at[left_ids], self._made_at[right_ids]) >= 0
            )
            pairs = pairs[is_active]
            left_ids = left_ids[is_active]
            right_ids = right_ids[is_active]
            left_is_later = self._made_at[left_ids] > self._made_at[right_ids]
            # Equal ranks merge leftmost first, so a boundary merge wins a tie with the right token.
            rank_limits = np.where(
                left_is_later, self._made_at[left_ids], self._made_at[right_ids] + 1
            )
            left_ids = np.where(left_is_later, self._right[left_ids], left_ids)
            right_ids = np.where(left_is_later, right_ids, self._left[right_ids])
        return is_compatible

    def _build_trie(
        self, merges: list[list[int]], compatible_flags: list[bool]
    ) -> None:
        """Build a trie of the tokens that encode as themselves. A base symbol's node is its id."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._made_at < 0).tolist()
        }
        nodes = {token: token for token in token_symbols}
        edges: dict[int, int] = {}
        for (left, right, token), is_compatible in zip(merges, compatible_flags):
            if is_compatible and left in nodes and right in nodes:
                node = nodes[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node * self._n_ids + symbol, self._n_ids + len(edges)
                    )
                nodes[token], token_symbols[token] = (
                    node,
                    token_symbols[left] + token_symbols[right],
                )
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(self._n_ids + len(edges), -1)
        self._token_at[list(nodes.values())] = list(nodes)

    def _longest_matches(
        self, symbols: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token starting at each position, and its end offset."""
        starts = np.arange(len(symbols))
        nodes = symbols.astype(np.int64)
        matches, match_ends = nodes.copy(), starts + 1
        for length in count(1):
            in_bounds = starts + length < word_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
            edges = self._edges.get_indexer(
                nodes * self._n_ids + symbols[starts + length]
            )
            starts = starts[edges >= 0]
            nodes = edges[edges >= 0] + self._n_ids
            if not len(starts):
                return matches, match_ends
            tokens = self._token_at[nodes]
            match_starts = starts[tokens >= 0]
            matches[match_starts], match_ends[match_starts] = (
                tokens[tokens >= 0],
                match_starts + length + 1,
            )
