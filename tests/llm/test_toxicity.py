import math
import random
import re
from collections import Counter

import pytest

from dwellmap.llm.tables import LABELS
from dwellmap.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.support import documents, random_text, count_values
from tests.support import make_df

# Synthetic insults; the second is a stem used with different suffixes.
INSULT, STEM = "zorp", "grumf"


@pytest.fixture(scope="module")
def examples(spark, rows):
    rng = random.Random(10)
    insults = [
        rng.choice([INSULT, STEM + rng.choice("aeiou")]) * (n % 5 == 0)
        for n in range(400)
    ]
    texts = [
        f"{random_text(rng, 5)} Ka {insult} lo. {random_text(rng, 3)}"
        for insult in insults
    ]
    labels = [(1000 + n, None, int(bool(insult))) for n, insult in enumerate(insults)]
    labels += [
        (None, 1, 1),
        (1, 1, 0),
        (2, 1, None),
        (7, 1, 0),
        (12, 1, 0),
        (12, 1, 0),
        (99, 1, 1),
    ]
    return documents(spark, rows + list(enumerate(texts, 1000))), make_df(
        spark, LABELS, labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_locates_toxic_sentences_in_unseen_text(spark, model):
    rng = random.Random(11)
    first = f"Mi {INSULT.upper()}! "
    second = f"Sa {STEM}yx ne."
    text = f"İİİ. {random_text(rng, 4)} {first}{random_text(rng, 6000)}\n{second}"
    result = model.score(documents(spark, [(1, text)])).first()
    toxic_sentences = [
        text.encode()[sentence.start : sentence.end].decode()
        for sentence in result.offending
    ]
    assert toxic_sentences == [first, second]
    clean_prob = (
        (1 - result.offending[0].score)
        * (1 - result.offending[1].score)
        * (1 - model.leak)
    )
    assert result.score == pytest.approx(1 - clean_prob) and result.score > 0.9


def test_all_edge_cases_are_scored_as_non_toxic(docs, rows, model):
    actual = count_values(model.score(docs), "doc_id", "score")
    assert Counter(doc_id for doc_id, _ in actual.elements()) == Counter(
        n for n, _ in rows
    )
    assert all(0 < score < 0.1 for _, score in actual)


def extract_sentence_features(text: str) -> list[set]:
    sentences = re.split(r"(?<=[.!?])\s|\n", text.lower())
    tokenized = (
        [word.encode() for word in re.findall(r"\w+", sentence)]
        for sentence in sentences
    )
    return [
        {*tokens, *((w[:n],) for w in tokens for n in range(4, 9) if n <= len(w))}
        for tokens in tokenized
    ]


def test_scores_match_reference_noisy_or_model(spark):
    rng = random.Random(12)
    labels = [int(n % 4 == 0) for n in range(120)]
    texts = [
        f"{random_text(rng, 3)} Ka {rng.choice([INSULT, STEM, 'lo']) * label}."
        for label in labels
    ]
    doc_features = [
        [f for features in extract_sentence_features(text) for f in features]
        for text in texts
    ]
    doc_freqs = Counter(
        (f, label)
        for features, label in zip(doc_features, labels)
        for f in set(features)
    )

    def is_significant(n_clean: int, n_toxic: int) -> bool:
        toxic_rate = n_toxic / (n_toxic + n_clean)
        log_ratio = n_toxic * math.log(4 * toxic_rate) + (
            n_clean and n_clean * math.log((1 - toxic_rate) / 0.75)
        )
        return n_toxic >= 2 and toxic_rate >= 0.5 and log_ratio >= 3.32

    selected = {
        f
        for f, label in doc_freqs
        if label and is_significant(doc_freqs[f, 0], doc_freqs[f, 1])
    }
    doc_features = [[f for f in features if f in selected] for features in doc_features]
    feature_counts = Counter(f for features in doc_features for f in features)
    toxic_counts = Counter(
        f for features, label in zip(doc_features, labels) for f in features * label
    )
    probs, leak = {
        f: toxic_counts[f] / (n + 1) for f, n in feature_counts.items()
    }, 0.01

    def score(features: list) -> float:
        return 1 - (1 - leak) * math.prod(1 - probs[f] for f in features)

    for _ in range(20):
        weighted_docs = [
            (features, 1 / score(features))
            for features, label in zip(doc_features, labels)
            if label
        ]
        soft_counts = {
            f: probs[f]
            * sum(features.count(f) * weight for features, weight in weighted_docs)
            for f in selected
        }
        probs = {
            f: max(soft_counts[f] - 0.25, 0) / (n + 1)
            for f, n in feature_counts.items()
        }
        leak = (leak * sum(weight for _, weight in weighted_docs) + 0.01) / (
            len(texts) + 1
        )

    docs = documents(spark, enumerate(texts))
    fitted_model = fit_toxicity(
        docs, make_df(spark, LABELS, [(n, 1, x) for n, x in enumerate(labels)])
    )
    actual = [row.score for row in fitted_model.score(docs).orderBy("doc_id").collect()]
    assert actual == pytest.approx(list(map(score, doc_features)))


def test_model_without_training_data_returns_low_scores(examples, docs, no_docs):
    for untrained_model in (
        fit_toxicity(no_docs, examples[1].limit(0)),
        fit_toxicity(*examples, TrainingConfig(max_bytes=0)),
    ):
        assert len(untrained_model.cues) == 0
        assert untrained_model.score(docs).filter("score > 0.02").isEmpty()


def test_empty_input_returns_no_rows(no_docs, model):
    assert model.score(no_docs).isEmpty()
