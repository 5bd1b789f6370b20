import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellmap.llm import search
from dwellmap.llm.search import SearchIndex
from dwellmap.llm.strata import (
    QueryTerms,
    Bm25,
    ShardSearcher,
    build_stratified_postings,
)
from dwellmap.llm.tables import BENCHMARK
from tests.llm.support import documents, id_order, random_text, count_values
from tests.support import make_df


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(rows, queries, limit: int, model: Bm25 = Bm25()) -> Counter:
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_docs = len(doc_terms)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def score(query_terms: Counter, term_freqs: Counter) -> int:
        length_norm = (
            100
            - model.b_percent
            + model.b_percent * term_freqs.total() * n_docs // total_length
        )
        return sum(
            query_terms[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + model.k1_tenths * length_norm)
            )
            for term in query_terms.keys() & term_freqs.keys()
        )

    hits = Counter()
    for item_id, text in set(queries):
        query_terms = Counter(extract_terms(text))
        scored = [
            (doc_id, score(query_terms, term_freqs)) for doc_id, term_freqs in doc_terms
        ]
        top_hits = sorted(scored, key=lambda hit: (-hit[1], id_order(hit[0])))[:limit]
        hits.update(
            (item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1] > 0
        )
    return hits


@pytest.fixture(scope="module")
def items(rows):
    rng = random.Random(11)
    edge_cases = [
        (50, None),
        (51, " ?! "),
        (52, "unheardof"),
        (None, "ONE one İstanbul_café"),
        (53, "ka"),
    ]
    longest = max((text or "" for _, text in rows), key=len)
    return (
        [(n, random_text(rng, 2)) for n in range(20)]
        + edge_cases
        + [(53, "ka"), (53, "lo"), (54, longest)]
    )


def test_edge_cases_match_brute_force(spark, docs, rows, items):
    queries_df = make_df(spark, BENCHMARK, items).withColumns(
        {n: F.lit(0) for n in ("doc_id", "term")}
    )
    assert count_values(
        SearchIndex.build(docs).search(queries_df), "*"
    ) == brute_force_search(rows, items, 20)


def test_reloaded_index_with_small_shards_handles_multiple_query_blocks(
    spark, docs, rows, items, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "_QUERIES_PER_BLOCK", 8)
    model = Bm25(k1_tenths=9, b_percent=100)
    SearchIndex.build(docs, model, shard_bytes=3000).save(str(tmp_path / "index"))
    index = SearchIndex.load(spark, str(tmp_path / "index"))
    hits_df = index.search(make_df(spark, BENCHMARK, items), 3)
    assert count_values(hits_df, "*") == brute_force_search(rows, items, 3, model)


def test_ties_between_duplicates_are_broken_by_lowest_doc_id(spark):
    ids = [None, *random.Random(12).sample(range(-3000, 3000), 6000)]
    index = SearchIndex.build(documents(spark, [(n, "the same text") for n in ids]))
    hits_df = index.search(make_df(spark, BENCHMARK, [(1, "same")]), 3)
    assert count_values(hits_df, "rank", "doc_id") == Counter()
    unrelated_rows = [(10_000 + n, "other words") for n in range(100)]
    index = SearchIndex.build(
        documents(spark, [(n, "the same text") for n in ids] + unrelated_rows)
    )
    hits_df = index.search(make_df(spark, BENCHMARK, [(1, "same")]), 3)
    assert count_values(hits_df, "rank", "doc_id") == Counter(
        [(1, -3000), (2, -2999), (3, -2998)]
    )


def test_prunes_strata_that_cannot_reach_the_top_k():
    docs = np.arange(500)
    length_norms = 200 - docs // 5
    term_freqs = np.where(docs == 7, 30, 1)
    postings = build_stratified_postings(
        np.zeros(500, np.int64), docs, term_freqs, length_norms
    )
    searcher = ShardSearcher(postings, length_norms, Bm25())
    hits = searcher.best(QueryTerms(*np.array([[0], [0], [1]])), limit=8)
    assert hits.docs.tolist() == [7, 495, 496, 497, 498, 499, 490, 491]
    assert searcher.strata_visited == 3


def test_empty_tables_return_no_hits(spark, docs, no_docs, items):
    queries_df = make_df(spark, BENCHMARK, items)
    assert SearchIndex.build(no_docs).search(queries_df).isEmpty()
    assert (
        SearchIndex.build(documents(spark, [(1, None), (2, "?")]))
        .search(queries_df)
        .isEmpty()
    )
    assert SearchIndex.build(docs).search(queries_df.limit(0)).isEmpty()
