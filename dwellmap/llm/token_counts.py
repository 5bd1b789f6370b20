"""Count the tokens of a unigram tokenizer without materializing them.

A unigram tokenizer (Kudo, "Subword Regularization", 2018) segments each pre-token into the pieces
with the highest total score. The best score of a prefix doesn't depend on what follows it, so each
task caches its distinct pre-tokens in a trie, computes the Viterbi forward score once per node, and
stores the token count at each terminal node. No shuffle is needed.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.arrays import build_keyed_batch, segment_sums, iter_text_chunks
from dwellmap.llm.frames import ROW_KEY_DDL, select_utf8_texts

# SentencePiece's space marker, and its unknown-character penalty below the minimum piece score.
_SPACE_SIGN, _UNKNOWN_PENALTY = "▁", 10.0
# Longer prefixes are rarely shared, so they are scored without adding an edge to the trie.
_SHARED_DEPTH = 256


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece log probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    scores: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file on the driver.

        Unigram models provide log probabilities. BPE models only rank their pieces, so these are
        assigned Zipfian probabilities and the resulting counts only approximate the model's own.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        pieces = (model.id_to_piece(i).replace(_SPACE_SIGN, " ") for i in ids)
        return cls(dict(zip(pieces, scores.tolist())))


class CountingTrie:
    """A pre-token cache whose nodes store each prefix's best score and that path's token count."""

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int) -> None:
        scores = vocabulary.scores
        # Index every suffix of each piece so the search for longer pieces stops at the first miss.
        suffixes = {
            piece[i:]: -math.inf for piece in scores for i in range(1, len(piece))
        }
        self._endings = suffixes | dict(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def count(self, pre_token: str) -> int:
        """Return the token count of the best segmentation. Ties favour longer final pieces."""
        cached = self._terminals.get(pre_token)
        return self._insert(pre_token) if cached is None else cached

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._terminals: dict[str, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _insert(self, pre_token: str) -> int:
        if len(self._scores) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, pre_token[:_SHARED_DEPTH]):
            edge = code_point << 32 | node
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._new_node(pre_token, path)
            path.append(node)
        if len(pre_token) > _SHARED_DEPTH:
            packed_path = array("q", path)
            while len(packed_path) <= len(pre_token):
                packed_path.append(node := self._new_node(pre_token, packed_path))
        count = self._terminals[pre_token] = self._counts[node]
        return count

    def _new_node(self, pre_token: str, path: Sequence[int]) -> int:
        """Add a node that extends ``path`` by one character, scored over pieces ending there."""
        scores = self._scores
        get_suffix_score = self._endings.get
        end = len(path)
        prev_node, n_tokens = path[-1], 1
        piece_score = get_suffix_score(pre_token[end - 1], -math.inf)
        if piece_score == -math.inf:
            piece_score = self._unknown
            n_tokens = len(pre_token[end - 1].encode())
        best_score = scores[prev_node] + piece_score
        for start in range(end - 2, -1, -1):
            piece_score = get_suffix_score(pre_token[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score = score
                prev_node = path[start]
                n_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[prev_node] + n_tokens)
        return len(scores) - 1


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, max_nodes: int = 650_000
) -> DataFrame:
    """Return ``n_pre_tokens`` and ``n_tokens`` for each row.

    A space is prepended to the text, with no other normalisation. Pre-tokens start at each run of
    spaces and at each line feed. A task resets its trie once it exceeds ``max_nodes`` nodes, which
    bounds memory without affecting the counts.

    Null and empty texts count as 0, and long texts and words are never truncated. Rows are counted
    independently, so ids may be null or non-unique and rows may be duplicated. Other columns are
    ignored, and empty input produces empty output.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = CountingTrie(vocabulary, max_nodes)
        for chunk, texts in iter_text_chunks(batches, 1 << 22):
            is_space = texts.data == ord(" ")
            is_run_start = is_space & np.diff(is_space, prepend=False)
            pre_tokens, indexes, bounds = texts.split(
                is_run_start | (texts.data == ord("\n"))
            )
            counts = np.fromiter(map(trie.count, pre_tokens), np.int64, len(pre_tokens))
            n_tokens = segment_sums(counts[indexes], bounds)
            yield build_keyed_batch(
                chunk, n_pre_tokens=np.diff(bounds), n_tokens=n_tokens
            )

    prefixed = select_utf8_texts(docs).withColumn(
        "text", F.expr("IF(text = '', '', ' ' || text)")
    )
    return prefixed.mapInArrow(
        count_batches, f"{ROW_KEY_DDL}, n_pre_tokens bigint, n_tokens bigint"
    )
