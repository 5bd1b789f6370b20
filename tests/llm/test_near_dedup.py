import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dwellmap.llm import near_dedup
from dwellmap.llm.frames import select_keyed_texts
from dwellmap.llm.minhash import MinHashConfig, estimate_jaccard, compute_sketches
from dwellmap.llm.near_dedup import find_near_duplicates
from tests.llm.support import (
    HASH_COLLISION_TEXTS,
    documents,
    replace_random_words,
    count_values,
    words,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_dedup(rows, shingle_words: int) -> Counter:
    def extract_shingles(text: str) -> set[str]:
        tokens = re.findall(
            "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        starts = range(max(len(tokens) - shingle_words + 1, 1))
        return {" ".join(tokens[start : start + shingle_words]) for start in starts} - {
            ""
        }

    shingle_sets = [(doc_id, extract_shingles(text or "")) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        overlap = len(a & b)
        if (
            overlap
            and None not in (id_a, id_b)
            and 5 * overlap >= 4 * (len(a) + len(b) - overlap)
        ):
            min_root, max_root = sorted([components[id_a], components[id_b]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return Counter(
        (n, len(shingles), components[n], n == components[n])
        for n, shingles in shingle_sets
    )


def test_edge_cases_match_brute_force(docs, rows):
    assert count_values(find_near_duplicates(docs), *COLUMNS) == brute_force_near_dedup(
        rows, 5
    )


@pytest.fixture(scope="module")
def crowds():
    """Rows that produce skewed LSH buckets, with their expected results.

    Includes a large near-duplicate cluster, many texts that share a passage, and pairs at the
    similarity threshold.
    """
    rng = random.Random(5)
    original, passage, omitted_original = (" ".join(words(rng, 120)) for _ in range(3))
    texts = [
        original,
        *(replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(400)),
    ]
    texts += [" ".join([passage, *words(rng, 40)]) for _ in range(400)]
    # Their original is omitted, so these variants only match when their edits are close together.
    texts += [replace_random_words(rng, omitted_original, 2) for _ in range(40)]
    chain_words = words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    threshold_words = [f"w{n}" for n in range(103)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:83]),
        " ".join(threshold_words[21:]),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return rows, brute_force_near_dedup(rows, 4)


def test_skewed_buckets_yield_all_matches_with_few_candidate_pairs(
    spark, crowds, monkeypatch
):
    rows, expected = crowds
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(candidates_df, *args):
        pair_counts.append(candidates_df.select("source", "target").distinct().count())
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    result_df = find_near_duplicates(
        documents(spark, rows), MinHashConfig(shingle_words=4)
    )
    assert count_values(result_df, *COLUMNS) == expected
    assert sum(pair_counts) < 15 * len(rows)


def test_finds_duplicates_that_do_not_match_the_bucket_representative(spark, crowds):
    rows, expected = crowds
    single_bucket_config = MinHashConfig(shingle_words=4, bands=1, band_rows=0)
    assert (
        count_values(
            find_near_duplicates(documents(spark, rows), single_bucket_config), *COLUMNS
        )
        == expected
    )


def test_polynomial_hash_collisions_are_not_duplicates(spark):
    texts = [
        *HASH_COLLISION_TEXTS,
        " ".join(f"x y z {text}" for text in HASH_COLLISION_TEXTS),
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHashConfig(shingle_words=4)
    )
    assert count_values(result_df, *COLUMNS) == Counter(
        [(0, 1, 0, True), (1, 1, 1, True), (2, 5, 2, True)]
    )


def test_candidate_pairs_scale_linearly_with_template_variants(spark, monkeypatch):
    rng = random.Random(6)
    pair_counts = Counter()
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(candidates_df, *args):
        pair_counts[size] += candidates_df.count()
        return original_confirmed(candidates_df, *args)

    def make_variant() -> str:
        return " ".join(
            f"w{n}" + (rng.choice("ab") if n % 10 == 5 else "") for n in range(200)
        )

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    for size in (400, 800):
        rows = [(n, make_variant()) for n in range(size)]
        result_df = find_near_duplicates(
            documents(spark, rows), MinHashConfig(shingle_words=4)
        )
        assert count_values(result_df, *COLUMNS) == brute_force_near_dedup(rows, 4)
    assert pair_counts[800] < 2.5 * pair_counts[400]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    config = MinHashConfig(shingle_words=1, bits=bits)

    def make_signatures(start: int, alias: str):
        rows = [
            (n, " ".join(f"{n}-{k}" for k in range(start, start + 150)))
            for n in range(60)
        ]
        return compute_sketches(
            select_keyed_texts(documents(spark, rows)), config
        ).selectExpr("doc_id", f"signature AS {alias}")

    pairs_df = make_signatures(0, "one").join(make_signatures(50, "other"), "doc_id")
    mean = pairs_df.select(F.avg(estimate_jaccard("one", "other", config))).first()[0]
    assert mean == pytest.approx(0.5, abs=0.025)


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
