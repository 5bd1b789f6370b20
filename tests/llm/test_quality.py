import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from dwellmap.llm.quality import ResamplingConfig, resample, resample_by_labels
from dwellmap.llm.tables import LABELS
from tests.llm.support import documents, random_text, count_values, words
from tests.support import make_df


def test_resampling_keeps_unlabelled_prose_and_drops_low_quality_text(spark):
    rng = random.Random(12)
    # Synthetic low-quality texts.
    junk_texts = ["!! ".join(words(rng, 80)).upper() for _ in range(60)]
    junk_texts += [" ".join(words(rng, 1) * 80) for _ in range(60)]
    rows = list(enumerate(junk_texts + [random_text(rng, 8) for _ in range(480)]))
    target_df = documents(spark, rows[len(junk_texts) :: 2])
    result_df = resample(
        documents(spark, rows), target_df, 0.8, ResamplingConfig(buckets=2048)
    )
    assert {n for (n,) in count_values(result_df.where("NOT kept"), "doc_id")} == set(
        range(len(junk_texts))
    )


def test_keeps_edge_case_rows_with_highest_sampling_scores(spark, docs, rows):
    result_pdf = resample(docs, documents(spark, rows[:9]), 0.4).toPandas()
    cutoff = result_pdf.draw.nlargest(math.ceil(0.4 * len(rows))).min()
    assert (
        len(result_pdf) == len(rows)
        and (result_pdf.kept == (result_pdf.draw >= cutoff)).all()
    )
    assert result_pdf[result_pdf.doc_id.isin([1, 2, 3])].log_weight.tolist() == [
        0,
        0,
        0,
    ]
    assert result_pdf[result_pdf.doc_id == 12].draw.nunique() == 1


def test_rows_are_sampled_in_proportion_to_their_weight(spark):
    docs = documents(spark, enumerate(["often", "seldom"] * 10_000))
    target_df = documents(spark, enumerate(["often", "often", "often", "seldom"] * 500))
    result_df = resample(
        docs, target_df, 0.05, ResamplingConfig(buckets=512, prior_per_bucket=0.001)
    )
    result_df = result_df.selectExpr("kept", "round(exp(log_weight), 6) AS weight")
    ((low_weight,), n_seldom), ((high_weight,), n_often) = sorted(
        count_values(result_df.where("kept"), "weight").items()
    )
    assert n_seldom + n_often == 1000
    # The unigram and the start-of-text bigram are each 3x as likely, so the weight ratio is 9.
    assert high_weight / low_weight == pytest.approx(
        9, rel=0.01
    ) and n_often == pytest.approx(900, abs=30)


def test_weights_match_unigram_and_bigram_likelihood_ratios(spark):
    rng = random.Random(13)
    vocabulary = ["ka", "lo", "mi", "ne"]
    raw = [rng.choices(vocabulary, k=rng.randint(1, 90)) for _ in range(300)]
    target = [rng.choices(vocabulary, [6, 3, 2, 1], k=9) for _ in range(900)]

    def get_ngrams(tokens: list[str]) -> list:
        return tokens + [
            pair if pair[0] != pair[1] else () for pair in pairwise([None, *tokens])
        ]

    config = ResamplingConfig(min_evidence=0, prior_per_bucket=1e-12)
    raw_counts, target_counts = (
        Counter(f for tokens in corpus for f in get_ngrams(tokens))
        for corpus in (raw, target)
    )
    ratio = (raw_counts.total() + config.buckets) / target_counts.total()
    expected = [
        sum(
            math.log(ratio * target_counts[f] / (raw_counts[f] + 1))
            for f in get_ngrams(s)
        )
        for s in raw
    ]
    docs, target_df = (
        documents(spark, enumerate(map(" ".join, corpus))) for corpus in (raw, target)
    )
    result_rows = resample(docs, target_df, 0.5, config).orderBy("doc_id").collect()
    assert [row.log_weight for row in result_rows] == pytest.approx(expected)


def test_sparse_labels_separate_prose_from_low_quality_text(spark):
    rng = random.Random(14)
    # Synthetic low-quality texts.
    junk_texts = [" | ".join(words(rng, rng.randint(40, 200))) for _ in range(60)]
    good_texts = [random_text(rng, rng.randint(2, 12)) for _ in range(300)]
    labels = [
        (n, int(n >= len(junk_texts)), None)
        for n in range(0, len(junk_texts + good_texts), 4)
    ]
    # Long texts contain many words that are out of vocabulary for such a small target corpus.
    rows = list(
        enumerate(junk_texts + good_texts + [random_text(rng, 600) for _ in range(5)])
    )
    result_df = resample_by_labels(
        documents(spark, rows), make_df(spark, LABELS, labels)
    )
    dropped_ids = {n for (n,) in count_values(result_df.where("NOT kept"), "doc_id")}
    assert dropped_ids <= set(range(len(junk_texts))) and len(
        dropped_ids
    ) >= 0.85 * len(junk_texts)


def test_keeps_all_documents_when_labels_are_uncorrelated_with_text(spark):
    rng = random.Random(15)
    rows = [(n, random_text(rng, 8)) for n in range(200)]
    labels_df = make_df(spark, LABELS, [(n, n % 2, None) for n, _ in rows])
    assert count_values(
        resample_by_labels(documents(spark, rows), labels_df), "kept"
    ) == {(True,): len(rows)}


@pytest.mark.parametrize(
    "labels", [[(5, None, 1), (None, 0, 0)], [(7, 0, 0)], [(7, 1, 0)]]
)
def test_keeps_all_documents_when_a_label_class_is_missing(spark, docs, rows, labels):
    result_df = resample_by_labels(docs, make_df(spark, LABELS, labels))
    assert count_values(result_df, "kept") == {(True,): len(rows)}


def test_empty_input_returns_no_rows(spark, no_docs):
    assert resample_by_labels(no_docs, make_df(spark, LABELS, [(5, 1, 0)])).isEmpty()
