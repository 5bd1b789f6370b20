import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dwellmap.llm import imatch
from dwellmap.llm.imatch import Lexicon, LexiconConfig, fingerprint_similarity
from tests.llm.support import (
    documents,
    replace_random_words,
    recorded_plans,
    count_values,
    words,
)
from tests.support import make_df

RULES = LexiconConfig(min_idf=1.0, max_idf=3.5, parts=3, levels=3)


def extract_terms(text: str | None) -> set[str]:
    return set(
        re.findall(
            r"(?:[^\W_\u3040-\u9fff]|\u0307)+|[\u3040-\u9fff]", (text or "").lower()
        )
    )


def test_fingerprint_hashes_each_subset_of_terms_in_idf_range(spark, docs, rows):
    doc_freqs = Counter(term for _, text in rows for term in extract_terms(text))
    lexicon_terms = [
        (t,) for t, n in doc_freqs.items() if 1.0 <= math.log(len(rows) / n) <= 3.5
    ]
    hashed_df = make_df(spark, "word string", lexicon_terms).selectExpr(
        "word", "hash(xxhash64(word), 0)"
    )
    term_hashes = dict(hashed_df.collect())
    thresholds = [2**32 // 4**level - 2**31 for level in range(3)]

    def build_subsets(text: str | None) -> list[list[int]]:
        doc_hashes = sorted(
            {term_hashes[term] for term in extract_terms(text) & term_hashes.keys()}
        )
        buckets = ([h for h in doc_hashes if h % 3 == n] for n in range(3))
        return [doc_hashes] + [
            [h for h in bucket if h < threshold]
            for bucket in buckets
            for threshold in thresholds
        ]

    subset_rows = [(doc_id, text or "", build_subsets(text)) for doc_id, text in rows]
    subsets_df = make_df(
        spark, "doc_id bigint, text string, sets array<array<int>>", subset_rows
    )
    expected = subsets_df.selectExpr(
        "doc_id",
        "size(sets[0])",
        """array_join(transform(sets, (own, n) -> CASE
            WHEN n = 0 THEN printf('%x', IF(size(own) > 0, xxhash64(own), xxhash64(text)))
            WHEN size(own) > 0 THEN printf('%x', hash(own)) ELSE '' END), '-')""",
    )
    actual = Lexicon.of_corpus(docs, RULES).fingerprint(docs)
    assert count_values(actual, "doc_id", "n_terms", "fingerprint") == count_values(
        expected, "*"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    texts = [
        " ".join(["the", *words(rng, rng.choice([30, 100, 400]))]) for _ in range(300)
    ]
    texts[0] = " ".join(words(rng, 8000))
    config = LexiconConfig(min_idf=2.0, max_idf=5.5)
    return texts, Lexicon.of_corpus(documents(spark, enumerate(texts)), config)


def compute_similarities(spark, lexicon, left_texts, right_texts) -> list[float]:
    left_df, right_df = (
        lexicon.fingerprint(documents(spark, enumerate(texts))).select(
            "doc_id", "fingerprint"
        )
        for texts in (left_texts, right_texts)
    )
    pairs = left_df.join(right_df.toDF("doc_id", "other"), "doc_id").orderBy("doc_id")
    return [
        row[0]
        for row in pairs.select(
            fingerprint_similarity("fingerprint", F.col("other"))
        ).collect()
    ]


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, corpus
):
    texts, lexicon = corpus
    noisy_texts = [
        f"{', '.join(reversed(text.split()))} {text} THE unheardof" for text in texts
    ]
    assert set(compute_similarities(spark, lexicon, texts, noisy_texts)) == {1.0}


def test_similarity_decreases_with_edit_size_at_any_text_length(spark, corpus):
    (texts, lexicon), rng = corpus, random.Random(9)
    minor_edit_scores, major_edit_scores = (
        compute_similarities(
            spark,
            lexicon,
            texts,
            [replace_random_words(rng, t, t.count(" ") // n) for t in texts],
        )
        for n in (30, 4)
    )
    unrelated_scores = compute_similarities(
        spark, lexicon, texts, texts[1:] + texts[:1]
    )
    assert (
        sum(minor_edit_scores)
        > 1.5 * sum(major_edit_scores)
        > 30 * sum(unrelated_scores)
    )
    assert (
        sum(a > b for a, b in zip(major_edit_scores, unrelated_scores))
        > 0.97 * len(texts)
        and major_edit_scores[0] > 0
    )


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark, corpus):
    actual = compute_similarities(
        spark, corpus[1], [None, "the", "the", ""], ["", "the", "unheardof", "the"]
    )
    assert actual == [1.0, 1.0, 0.0, 0.0]


def test_fingerprints_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    docs, monkeypatch
):
    lexicon = Lexicon.of_corpus(docs, RULES)
    expected = count_values(lexicon.fingerprint(docs), "*")
    assert (
        count_values(
            replace(lexicon, rules=replace(RULES, seed=1)).fingerprint(docs), "*"
        )
        != expected
    )
    monkeypatch.setattr(imatch, "_MOST_BROADCAST_TERMS", 0)
    assert count_values(lexicon.fingerprint(docs), "*") == expected


def test_plans_contain_no_python_udfs(docs):
    with recorded_plans() as plans:
        Lexicon.of_corpus(docs).fingerprint(docs).write.format("noop").mode(
            "append"
        ).save()
    assert len(plans) >= 2 and not any(
        re.search("Python|Arrow|Pandas", plan) for plan in plans
    )


def test_empty_input_returns_no_rows(no_docs):
    assert Lexicon.of_corpus(no_docs).fingerprint(no_docs).isEmpty()
