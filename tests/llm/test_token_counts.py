import random
import tracemalloc
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from dwellmap.llm.queries import SENTENCEPIECE_FILE, get_tokenizer_path
from dwellmap.llm.token_counts import CountingTrie, UnigramVocabulary, count_tokens
from tests.llm.support import documents, random_text, count_values


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(get_tokenizer_path(SENTENCEPIECE_FILE))


def viterbi_count(text: str, scores: dict[str, float]) -> int:
    """Count the tokens in the highest-scoring segmentation, without pre-tokenization or a trie."""
    unknown_score = min(scores.values()) - 10
    max_piece_length = max(map(len, scores))
    best = [(0.0, 0)]
    for end, char in enumerate(text, 1):
        paths = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(max(end - max_piece_length, 0), end)
            if text[start:end] in scores
        ]
        if char not in scores:
            paths.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(char.encode()))
            )
        best.append(max(paths, key=lambda path: path[0]))
    return best[-1][1]


def test_edge_cases_match_brute_force_regardless_of_trie_size(docs, rows, vocabulary):
    expected = Counter(
        (doc_id, viterbi_count(f" {text}", vocabulary.scores) if text else 0)
        for doc_id, text in rows
    )
    assert (
        count_values(count_tokens(docs, vocabulary), "doc_id", "n_tokens") == expected
    )
    assert (
        count_values(count_tokens(docs, vocabulary, max_nodes=50), "doc_id", "n_tokens")
        == expected
    )


def test_shared_prefix_is_scored_once():
    scores = {"a": -1.0, "b": -1.0, "c": -5.0, "ab": -1.5, "bc": -1.5}
    trie = CountingTrie(UnigramVocabulary(scores), max_nodes=100)
    assert [trie.count(word) for word in ("abab", "ab", "abc", "abé", "abab")] == [
        2,
        1,
        2,
        3,
        2,
    ]
    assert len(trie) == len({"", "a", "ab", "aba", "abab", "abc", "abé"})


def test_long_word_uses_bounded_memory_per_character():
    trie = CountingTrie(
        UnigramVocabulary({"a": -1.0, "b": -1.0, "ab": -1.5}), max_nodes=100
    )
    tracemalloc.start()
    try:
        assert trie.count("ab" * 100_000) == 100_000
        assert tracemalloc.get_traced_memory()[1] < 40 * 200_000
    finally:
        tracemalloc.stop()


def test_token_counts_approximate_sentencepiece(spark, vocabulary):
    text = random_text(random.Random(9), 300)
    reference_tokens = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_FILE)
    ).encode(text)
    result = count_tokens(documents(spark, [(1, text)]), vocabulary).first()
    assert result.n_tokens == pytest.approx(len(reference_tokens), rel=0.05)
    assert result.n_pre_tokens == len(text.split())


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert count_tokens(no_docs, vocabulary).isEmpty()
