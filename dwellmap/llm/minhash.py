"""Word shingling and b-bit MinHash sketches.

See Li and König, "b-Bit Minwise Hashing" (2010). Only the lowest bits of each MinHash value are
stored, so different values can collide, and the Jaccard estimate corrects for that.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.arrays import (
    RollingHash,
    TextBuffer,
    run_start_mask,
    build_keyed_batch,
    build_list_array,
    mix64,
    iter_text_chunks,
)
from dwellmap.llm.frames import ROW_KEY_DDL

_SKETCHES_DDL = f"""{ROW_KEY_DDL}, n_shingles bigint, content binary, bands array<bigint>,
    signature array<bigint>"""
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash and LSH settings for near-duplicate detection.

    Texts are near-duplicates if their shingles of ``shingle_words`` words have a Jaccard similarity
    of at least ``percent`` percent.

    A signature stores ``bits`` bits of each of ``hashes`` MinHash values. The LSH bands use the
    first ``bands`` * ``band_rows`` values at full width. With the defaults, the probability that a
    pair shares no band is one in eight million at the threshold, and one in ten billion at 85
    percent similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    bits: int = 2
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError("bits must be 1, 2, 4 or 8, and fill whole 64-bit words")
        if self.bands * self.band_rows > self.hashes or not 0 < self.percent <= 100:
            raise ValueError(
                "the bands must fit into the hashes, and percent lie from 1 to 100"
            )

    @property
    def lowest_estimate(self) -> float:
        """Minimum Jaccard estimate for a candidate pair: six standard errors below the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return self.percent / 100 - 6 * std_error


def compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each text's ``n_shingles``, ``content`` (word digest), ``bands`` and ``signature``."""

    def compute_count_and_digest(text: bytes, hashes: np.ndarray) -> tuple[int, bytes]:
        words = text.lower().split()
        # Distinct hashes imply distinct shingles, but equal hashes may be collisions.
        may_have_duplicates = len(hashes) <= len(words) - config.shingle_words
        distinct_shingles = (
            shingle_set(text, config.shingle_words) if may_have_duplicates else hashes
        )
        return len(distinct_shingles), hashlib.sha256(b" ".join(words)).digest()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            shingle_hashes = hash_shingles(chunk_texts, config.shingle_words)
            minhashes = _compute_minhashes(shingle_hashes, config.hashes)
            encoded_texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            shingle_counts, digests = zip(
                *map(compute_count_and_digest, encoded_texts, shingle_hashes)
            )
            yield build_keyed_batch(
                chunk,
                n_shingles=pa.array(shingle_counts),
                content=pa.array(digests),
                bands=_matrix_to_list_array(_hash_bands(minhashes, config)),
                signature=_matrix_to_list_array(_pack_low_bits(minhashes, config.bits)),
            )

    return texts.mapInArrow(sketch_batches, _SKETCHES_DDL)


def estimate_jaccard(left_col: str, right_col: str, config: MinHashConfig) -> Column:
    """Estimate Jaccard similarity by counting mismatched b-bit fields in two signature columns."""
    lowest_bits = sum(1 << shift for shift in range(0, 64, config.bits))
    mask = np.uint64(lowest_bits).view(np.int64)
    mismatch_bits = " | ".join(
        f"shiftrightunsigned(a ^ b, {shift})" for shift in range(config.bits)
    )
    mismatch_counts = f"zip_with({left_col}, {right_col}, (a, b) -> bit_count(({mismatch_bits}) & {mask}L))"
    match_rate = (
        1
        - F.expr(f"aggregate({mismatch_counts}, 0, (total, n) -> total + n)")
        / config.hashes
    )
    collision_prob = 0.5**config.bits
    return (match_rate - collision_prob) / (1 - collision_prob)


def hash_shingles(texts: TextBuffer, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_set``."""
    is_upper = texts.data - ord("A") < 26
    starts, ends = texts.runs(~texts.is_space())
    word_hashes = RollingHash(texts.data | is_upper.view(np.uint8) << 5).of(
        starts, ends
    )
    bounds = np.searchsorted(starts, texts.bounds)
    n_words = np.diff(bounds)
    lengths = np.repeat(np.minimum(n_words, shingle_words), n_words)
    shingle_starts = np.flatnonzero(
        np.arange(len(word_hashes)) + lengths <= np.repeat(bounds[1:], n_words)
    )
    hashes = RollingHash(word_hashes).of(
        shingle_starts, shingle_starts + lengths[shingle_starts]
    )
    ranges = pairwise(np.searchsorted(shingle_starts, bounds).tolist())
    return [
        values[run_start_mask(values)]
        for values in (np.sort(hashes[start:end]) for start, end in ranges)
    ]


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the set of word n-grams after lowercasing A-Z and splitting on ASCII whitespace.

    A non-blank text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_words, len(words))))))


def _compute_minhashes(shingle_hashes: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return each set's minimum under each hash function, remixed so that all bits are uniform."""
    salts = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
    multipliers = (salts | 1).astype(np.uint32)
    minhashes = np.full(
        (len(shingle_hashes), num_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for doc_minhashes, doc_hashes in zip(minhashes, shingle_hashes):
        odd_hashes = (doc_hashes >> 8 | 1).astype(np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            )
            np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)
    return mix64(minhashes + salts)


def _hash_bands(minhashes: np.ndarray, config: MinHashConfig) -> np.ndarray:
    band_values = minhashes[:, : config.bands * config.band_rows]
    return band_values.reshape(len(minhashes), config.bands, config.band_rows).sum(
        axis=2
    )


def _pack_low_bits(minhashes: np.ndarray, bits: int) -> np.ndarray:
    fields = (minhashes & (1 << bits) - 1).reshape(len(minhashes), -1, 64 // bits)
    return np.bitwise_or.reduce(
        fields << np.arange(0, 64, bits, dtype=np.uint64), axis=2
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )
