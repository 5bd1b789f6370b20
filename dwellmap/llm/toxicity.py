"""Detect toxic documents and their offending sentences using only document-level labels.

This is multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, "A Framework for
Multiple-Instance Learning", 1998): a document is a bag of sentences, and is toxic if any sentence
is. Sentences are scored from lexical features (*cues*): their lowercased words and the byte
prefixes of those words, so that unseen forms of a known stem also match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.arrays import (
    RollingHash,
    TextBuffer,
    run_start_mask,
    build_keyed_batch,
    build_list_array,
    iter_text_chunks,
)
from dwellmap.llm.frames import (
    ROW_KEY_DDL,
    aggregate_labels,
    sample_labelled_texts,
    settle,
    select_utf8_texts,
)

_STEM_BYTES = range(4, 9)
_SCORES_DDL = f"""{ROW_KEY_DDL}, score double,
    offending array<struct<start: bigint, end: bigint, score: double>>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and regularisation settings for rare cues.

    The sample is capped at ``max_documents`` labelled documents and ``max_bytes`` of text. A cue is
    selected if its association with toxic documents has a log-likelihood ratio of at least
    ``min_evidence``; the default corresponds to a 1% significance level. Each of the ``passes`` EM
    iterations subtracts ``discount`` from a cue's expected toxic count and smooths the estimate
    with ``harmless_prior`` non-toxic pseudo-counts.
    """

    max_documents: int = 20_000
    max_bytes: int = 100_000_000
    min_evidence: float = 3.32
    passes: int = 20
    discount: float = 0.25
    harmless_prior: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model with per-cue toxicity probabilities and a document-level leak term."""

    cues: np.ndarray
    strengths: np.ndarray
    leak: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Return a toxicity ``score`` from 0 to 1 and the ``offending`` sentences for each row.

        ``offending`` holds the byte ranges and scores of sentences that meet ``sentence_threshold``.

        Null texts, empty texts and texts of any length with no cues score the leak probability.
        Scores depend only on the text, so ids may be null or non-unique and identical texts score
        the same. Empty input produces empty output.
        """

        def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, texts in iter_text_chunks(batches):
                yield self._score_chunk(chunk, texts, sentence_threshold)

        return select_utf8_texts(docs).mapInArrow(score_chunks, _SCORES_DDL)

    def _score_chunk(
        self, chunk: pa.RecordBatch, texts: TextBuffer, threshold: float
    ) -> pa.RecordBatch:
        starts, ends = texts.sentences()
        rows = texts.rows_at(starts)
        sentences, cues, _ = _find_cue_occurrences(texts, self.cues)
        sentence_scores = _noisy_or(self.strengths[cues], sentences, len(starts))
        flagged = np.flatnonzero(sentence_scores >= threshold)
        row_offsets = texts.bounds[rows[flagged]]
        fields = [
            starts[flagged] - row_offsets,
            ends[flagged] - row_offsets,
            sentence_scores[flagged],
        ]
        offending = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return build_keyed_batch(
            chunk,
            score=_noisy_or(sentence_scores, rows, len(texts), self.leak),
            offending=build_list_array(
                np.searchsorted(starts[flagged], texts.bounds), offending
            ),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents with a ``toxic`` label of 0 or 1.

    Null ids and labels are ignored, conflicting labels resolve to 1, and rows are deduplicated.
    With no toxic examples, the model has no cues and scores every text close to 0.
    """
    sample = _sample_training_data(docs, labels, config)
    label_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = label_counts.get(True, 0)
    n_total = sum(label_counts.values())
    cues = _select_significant_cues(sample, n_toxic, n_total, config.min_evidence)
    occurrences = _collect_cue_occurrences(sample, cues)
    strengths, leak = _fit_em(occurrences, len(cues), n_toxic, n_total, config)
    return ToxicityModel(cues[strengths > 0], strengths[strengths > 0], leak)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    doc_labels = aggregate_labels(labels, "toxic")
    sample = settle(
        sample_labelled_texts(
            select_utf8_texts(docs), doc_labels, config.max_documents
        ).distinct()
    )
    sizes = sample.selectExpr("row_key", "octet_length(text) AS n_bytes").orderBy(
        "row_key"
    )
    keys, n_bytes = (
        column.to_numpy() for column in sizes.limit(config.max_documents).toArrow()
    )
    selected_keys = keys[np.cumsum(n_bytes) <= config.max_bytes]
    return (
        sample.filter(F.col("row_key") <= int(selected_keys[-1]))
        if len(selected_keys)
        else sample.limit(0)
    )


def _select_significant_cues(
    sample: DataFrame, n_toxic: int, n_total: int, min_evidence: float
) -> np.ndarray:
    """Select cues significantly associated with toxic documents, using a likelihood-ratio test."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, 1 << 21):
            lowercased = texts.lower()
            hashes, positions = _extract_cues(lowercased)
            rows = lowercased.rows_at(positions)
            order = np.argsort(hashes, kind="stable")
            order = order[run_start_mask(hashes[order], rows[order])]
            run_starts = np.flatnonzero(run_start_mask(hashes[order]))
            is_toxic = chunk["label"].cast(pa.int64()).to_numpy()[rows[order]]
            yield pa.record_batch(
                {
                    "cue": hashes[order[run_starts]].view(np.int64),
                    "toxic": np.add.reduceat(is_toxic, run_starts),
                    "total": np.diff(run_starts, append=len(order)),
                }
            )

    if not 0 < n_toxic < n_total:
        return np.empty(0, np.uint64)
    partial_counts = sample.mapInArrow(
        count_documents, "cue bigint, toxic bigint, total bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.expr("sum(toxic) AS toxic"), F.expr("sum(total) - sum(toxic) AS clean")
    )
    base_rate = n_toxic / n_total
    log_likelihood_ratio = F.expr(f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + clean * ln(greatest(clean, 1) / (toxic + clean) / {1 - base_rate}D)""")
    candidates = counts.filter(
        f"toxic >= 2 AND toxic / (toxic + clean) >= {(1 + 2 * base_rate) / 3}D"
    )
    significant = (
        candidates.filter(log_likelihood_ratio >= min_evidence).select("cue").toArrow()
    )
    return np.sort(significant["cue"].to_numpy().view(np.uint64))


def _collect_cue_occurrences(sample: DataFrame, cues: np.ndarray) -> pa.Table:
    """Collect the cues of each sentence in the sample, sorted by document and sentence."""

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            sentences, cue_ids, rows = _find_cue_occurrences(texts, cues)
            # Index from each text's first sentence with a cue, so chunking doesn't affect indexes.
            sentence_idx = sentences - sentences[np.searchsorted(rows, rows)]
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"].take(rows),
                    "label": chunk["label"].take(rows),
                    "sentence": sentence_idx.astype(np.int32),
                    "cue": cue_ids.astype(np.int32),
                }
            )

    occurrences = sample.mapInArrow(
        find_occurrences, "row_key bigint, label boolean, sentence int, cue int"
    )
    return occurrences.toArrow().sort_by(
        [(name, "ascending") for name in occurrences.columns]
    )


def _fit_em(
    occurrences: pa.Table,
    n_cues: int,
    n_toxic: int,
    n_total: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Estimate the cue strengths and the leak probability by expectation maximisation."""
    row_keys, labels, sentence_idx, cues = (column.to_numpy() for column in occurrences)
    is_doc_start = run_start_mask(row_keys)
    is_sentence_start = run_start_mask(row_keys, sentence_idx)
    documents = np.cumsum(is_doc_start) - 1
    sentences = np.cumsum(is_sentence_start) - 1
    is_toxic = labels[is_doc_start]
    sentence_documents = documents[is_sentence_start]
    smoothed_counts = np.bincount(cues, minlength=n_cues) + config.harmless_prior

    strengths = np.bincount(cues, labels, n_cues) / smoothed_counts
    leak = 0.01
    for _ in range(config.passes):
        sentence_scores = _noisy_or(strengths[cues], sentences, len(sentence_documents))
        doc_weights = is_toxic / _noisy_or(
            sentence_scores, sentence_documents, len(is_toxic), leak
        )
        expected_counts = strengths * np.bincount(cues, doc_weights[documents], n_cues)
        strengths = np.maximum(expected_counts - config.discount, 0) / smoothed_counts
        expected_leak_count = leak * doc_weights.sum() + n_toxic - is_toxic.sum()
        leak = (expected_leak_count + 0.01) / (n_total + 1)
    return strengths, float(leak)


def _noisy_or(
    probabilities: np.ndarray, groups: np.ndarray, n_groups: int, leak: float = 0
) -> np.ndarray:
    """Return the probability, per group, that the leak or any independent cause is active."""
    prob_inactive = np.full(n_groups, 1.0 - leak)
    np.multiply.at(prob_inactive, groups, 1 - probabilities)
    return 1 - prob_inactive


def _extract_cues(lowercased: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start offsets of all words and stems."""
    starts, ends = lowercased.runs(lowercased.is_word())
    hasher = RollingHash(lowercased.data)
    stem_starts = [starts[ends - starts >= length] for length in _STEM_BYTES]
    stem_hashes = [
        hasher.of(offsets, offsets + length)
        for offsets, length in zip(stem_starts, _STEM_BYTES)
    ]
    word_hashes = ~hasher.of(starts, ends)
    return np.concatenate([word_hashes, *stem_hashes]), np.concatenate(
        [starts, *stem_starts]
    )


def _find_cue_occurrences(
    texts: TextBuffer, known_cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (sentence, cue index) pairs for known cues, and the row of each pair."""
    lowercased = texts.lower()
    hashes, positions = _extract_cues(lowercased)
    indexes = pc.index_in(hashes, pa.array(known_cues)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(indexes >= 0)
    starts, _ = lowercased.sentences()
    sentences = np.searchsorted(starts, positions[matches], "right") - 1
    sentences, cues = np.divmod(np.unique(sentences << 32 | indexes[matches]), 1 << 32)
    return sentences, cues, lowercased.rows_at(starts[sentences])
