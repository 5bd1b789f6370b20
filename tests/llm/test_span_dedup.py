import random
import re
from collections import Counter

from dwellmap.llm.span_dedup import SpanRules, remove_repeated_spans
from tests.llm.support import (
    HASH_COLLISION_TEXTS,
    documents,
    id_order,
    random_text,
    count_values,
    random_chinese_text,
    words,
)

SENTENCE_PATTERN = re.compile(r"(?=\S).*?(?:[.!?](?=\s)|[。！？]|\n|\Z)\s*", re.ASCII)


def find_spans(sentences: list[str], config: SpanRules) -> list[tuple[int, int]]:
    sizes = [len(b"".join(sentence.encode().split())) for sentence in sentences]
    spans = set()
    for first in range(len(sizes)):
        for last in range(first + 1, min(first + config.sentences, len(sizes) + 1)):
            if sum(sizes[first:last]) >= config.long_bytes:
                spans.add((first, last))
        if (last := first + config.sentences) <= len(sizes):
            forward_spans = ((first, end) for end in range(last, len(sizes) + 1))
            backward_spans = ((start, last) for start in range(first, -1, -1))
            for candidates in (forward_spans, backward_spans):
                spans.add(
                    next(
                        (
                            span
                            for span in candidates
                            if sum(sizes[slice(*span)]) >= config.min_bytes
                        ),
                        None,
                    )
                )
    return sorted(spans - {None})


def brute_force_span_dedup(rows, config: SpanRules) -> Counter:
    first_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        sentences = SENTENCE_PATTERN.findall(text := text or "")
        seen_in_doc, removed_indices = set(), set()
        for first, last in find_spans(sentences, config):
            content = b"".join("".join(sentences[first:last]).encode().split())
            if (
                first_doc_ids.setdefault(content, doc_id) != doc_id
                or content in seen_in_doc
            ):
                removed_indices.update(range(first, last))
            seen_in_doc.add(content)
        leading_whitespace = text[: len(text) - sum(map(len, sentences))]
        kept_sentences = (
            sentence for n, sentence in enumerate(sentences) if n not in removed_indices
        )
        results[doc_id, leading_whitespace + "".join(kept_sentences)] += 1
    return results


def test_edge_cases_match_brute_force(docs, rows):
    assert count_values(
        remove_repeated_spans(docs), "doc_id", "text"
    ) == brute_force_span_dedup(rows, SpanRules())


def test_keeps_first_occurrence_and_short_repeated_spans(spark):
    rng = random.Random(2)
    passage = random_text(rng, 8)
    unique_texts = [random_text(rng, 4) for _ in range(4)]
    long_sentence = " ".join(words(rng, 55)) + "."
    texts = [
        f"{unique_texts[0]}\n{passage}\n{long_sentence}\nNo. Yes. No.",
        f"{unique_texts[1]}\n{passage}",
        f"{long_sentence}\n{unique_texts[2]}",
        f"{unique_texts[3]}\nNo. Yes. No.",
    ]
    actual = count_values(
        remove_repeated_spans(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert actual == Counter(
        enumerate([texts[0], f"{unique_texts[1]}\n", unique_texts[2], texts[3]])
    )


def test_removes_duplicate_text_without_spaces(spark):
    text = random_chinese_text(random.Random(3), 40)
    result_df = remove_repeated_spans(documents(spark, [(1, text), (2, text)]))
    assert count_values(result_df, "doc_id", "text") == Counter([(1, text), (2, "")])


def test_polynomial_hash_collisions_are_not_duplicates(spark):
    result_df = remove_repeated_spans(
        documents(spark, enumerate(map(" ".join, HASH_COLLISION_TEXTS)))
    )
    assert count_values(result_df, "n_removed") == {(0,): 2}


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_spans(no_docs).isEmpty()
