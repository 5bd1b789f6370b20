"""Build and search the postings for one shard of a length-stratified inverted index.

BM25 depends on a document only through the term frequency and the length normaliser. Documents with
the same normaliser form a *stratum*. A term's postings are sorted by stratum, then by descending
frequency. Each run of equal frequency therefore shares one impact score, and the first run gives an
upper bound on the term's contribution to any score in the stratum.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellmap.llm.arrays import TextBuffer, run_start_mask


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 (k1 in tenths, b in percent), so sums are independent of order."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )

    def normalisers(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length normalisers (100 at average length). Products can exceed 64 bits."""
        scaled = (
            lengths.astype(object) * (self.b_percent * n_documents) // max(n_terms, 1)
        )
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(self, frequencies: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Return the score contribution of a unit-weight term, which saturates at one million."""
        return (
            10**9 * frequencies // (1000 * frequencies + self.k1_tenths * normalisers)
        )


class Postings(NamedTuple):
    """Term ``t`` occurs in ``docs[bounds[t]:bounds[t + 1]]``; ``frequencies`` is parallel to it."""

    bounds: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray


class QueryTerms(NamedTuple):
    """Distinct (query, term) pairs and their term weights."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Hits(NamedTuple):
    """Scored (query, document) pairs."""

    queries: np.ndarray
    docs: np.ndarray
    scores: np.ndarray


def term_byte_mask(texts: TextBuffer) -> np.ndarray:
    """Return a mask of term bytes: ASCII letters, ASCII digits and all non-ASCII bytes."""
    data = texts.data
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)


def compute_term_frequencies(
    texts: TextBuffer,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased vocabulary and parallel term index, row and count arrays."""
    mask = term_byte_mask(texts)
    starts, ends = texts.runs(mask)
    term_bytes = texts.data[mask]
    term_bytes |= (term_bytes - ord("A") < 26).view(np.uint8) << 5
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(term_bytes)]
    encoded = pc.dictionary_encode(
        pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    )
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.bounds))
    )
    keys = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | rows)
    run_starts = np.flatnonzero(run_start_mask(keys))
    pairs = keys[run_starts]
    return (
        encoded.dictionary,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def build_stratified_postings(
    terms: np.ndarray,
    docs: np.ndarray,
    frequencies: np.ndarray,
    normalisers: np.ndarray,
) -> Postings:
    """Sort postings by term, stratum and descending frequency, given per-document normalisers."""
    levels, strata = np.unique(normalisers, return_inverse=True)
    list_ids = terms * len(levels) + strata[docs]
    order = np.argsort(
        list_ids * (frequencies.max(initial=0) + 1) - frequencies, kind="stable"
    )
    bounds = np.append(0, np.cumsum(np.bincount(terms)))
    return Postings(
        bounds, docs[order].astype(np.int32), frequencies[order].astype(np.int32)
    )


class ShardSearcher:
    """Batched top-k search over one shard. Ties are broken by document index."""

    def __init__(
        self, postings: Postings, normalisers: np.ndarray, model: Bm25
    ) -> None:
        levels, strata = np.unique(normalisers, return_inverse=True)
        self._members = np.argsort(strata, kind="stable")
        self._stratum_bounds = np.append(0, np.cumsum(np.bincount(strata)))
        self._seats = (np.argsort(self._members) - self._stratum_bounds[strata])[
            postings.docs
        ]

        terms = np.repeat(np.arange(len(postings.bounds) - 1), np.diff(postings.bounds))
        runs = np.flatnonzero(
            run_start_mask(terms, strata[postings.docs], postings.frequencies)
        )
        run_strata = strata[postings.docs[runs]]
        frequencies = postings.frequencies[runs].astype(np.int64)
        self._impacts = model.impacts(frequencies, levels[run_strata])
        self._run_bounds = np.append(runs, len(terms))

        # A posting list holds the runs of one term in one stratum.
        lists = np.flatnonzero(run_start_mask(terms[runs], run_strata))
        self._list_bounds = np.append(lists, len(runs))
        self._list_strata = run_strata[lists]
        self._term_bounds = np.searchsorted(runs[lists], postings.bounds)
        self.strata_visited = 0

    def best(self, query_terms: QueryTerms, limit: int) -> Hits:
        """Return the top ``limit`` hits with a positive score for each query.

        Each query visits strata in descending order of upper bound, and terminates early once the
        bound falls below its top-k threshold. The n-th visits of all queries run as one batch.
        """
        term_idx, lists = _expand_groups(query_terms.terms, self._term_bounds)
        queries = query_terms.queries[term_idx]
        weights = query_terms.weights[term_idx]
        strata = self._list_strata[lists]
        max_scores = np.zeros(
            (queries.max(initial=0) + 1, len(self._stratum_bounds) - 1), np.int64
        )
        np.add.at(
            max_scores,
            (queries, strata),
            weights * self._impacts[self._list_bounds[lists]],
        )
        visit_ranks = np.argsort(np.argsort(-max_scores))[queries, strata]
        visit_order = np.argsort(visit_ranks, kind="stable")

        hits = Hits(*np.empty((3, 0), np.int64))
        thresholds = np.ones(len(max_scores), np.int64)
        for start, end in pairwise(np.append(0, np.cumsum(np.bincount(visit_ranks)))):
            batch = visit_order[start:end]
            batch = batch[
                max_scores[queries[batch], strata[batch]] >= thresholds[queries[batch]]
            ]
            if not len(batch):
                break
            new_hits = self._score(
                queries[batch], lists[batch], weights[batch], thresholds
            )
            if len(new_hits.docs):
                hits, ranks = _top_k_per_query(
                    Hits(*map(np.concatenate, zip(hits, new_hits))), limit
                )
                thresholds[hits.queries[ranks == limit]] = hits.scores[ranks == limit]
        return hits

    def _score(
        self,
        queries: np.ndarray,
        lists: np.ndarray,
        weights: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        """Score one stratum per query and return the hits that meet the query's threshold."""
        query_ids, first_idx, inverse = np.unique(
            queries, return_index=True, return_inverse=True
        )
        self.strata_visited += len(query_ids)
        query_idx, doc_idx = _expand_groups(
            self._list_strata[lists[first_idx]], self._stratum_bounds
        )
        offsets = np.flatnonzero(run_start_mask(query_idx))[inverse]
        list_idx, runs = _expand_groups(lists, self._list_bounds)
        run_scores = weights[list_idx] * self._impacts[runs]
        run_idx, postings = _expand_groups(runs, self._run_bounds)
        scores = np.zeros(len(query_idx), np.int64)
        np.add.at(
            scores,
            offsets[list_idx][run_idx] + self._seats[postings],
            run_scores[run_idx],
        )
        hit_idx = np.flatnonzero(scores >= thresholds[query_ids][query_idx])
        return Hits(
            query_ids[query_idx[hit_idx]],
            self._members[doc_idx[hit_idx]],
            scores[hit_idx],
        )


def _expand_groups(
    groups: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group's index range into (position in ``groups``, element index) arrays."""
    sizes = bounds[groups + 1] - bounds[groups]
    positions = np.repeat(np.arange(len(groups)), sizes)
    return (
        positions,
        np.arange(len(positions)) + (bounds[groups + 1] - np.cumsum(sizes))[positions],
    )


def _top_k_per_query(hits: Hits, limit: int) -> tuple[Hits, np.ndarray]:
    """Return the top ``limit`` hits for each query and their 1-based ranks."""
    order = np.lexsort((hits.docs, -hits.scores, hits.queries))
    queries = hits.queries[order]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(queries, queries)
    return (
        Hits(*(column[order[ranks <= limit]] for column in hits)),
        ranks[ranks <= limit],
    )
