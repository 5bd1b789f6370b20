"""Select documents that resemble a target corpus using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The target
and raw corpora are each modelled as a bag of hashed n-grams. A document's weight is its likelihood
ratio under the two models. Taking the top k log weights after adding Gumbel noise gives a weighted
sample of size k without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.arrays import (
    RollingHash,
    TextBuffer,
    build_keyed_batch,
    mix64,
    segment_sums,
    iter_text_chunks,
)
from dwellmap.llm.frames import (
    ROW_KEY_DDL,
    aggregate_labels,
    sample_labelled_texts,
    settle,
    select_utf8_texts,
)

_WEIGHTS_DDL = (
    f"{ROW_KEY_DDL}, n_tokens bigint, log_weight double, draw double, rank_key bigint"
)
_RADIX_BITS = 16
# Bin log weights in steps of about one percent, so any corpus has at most a few thousand bins.
_WEIGHT_BIN_SQL = "int(round(100 * asinh(log_weight)))"


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    ``buckets`` is the number of hashed features per model, and ``seed`` seeds the Gumbel noise.

    The target model differs from the raw model only in features whose count is more than
    ``min_evidence`` standard errors from the expected count. Otherwise a small target would
    penalise good documents for every word it happens to lack. The model is then smoothed with the
    raw model as a prior, using ``prior_per_bucket`` pseudo-counts for each significant bucket and
    the same amount for all remaining buckets combined.

    When labels determine the sample size, the sample aims to exclude a fraction ``junk_recall`` of
    the bad documents while losing at most a fraction ``good_loss`` of the good ones.
    """

    buckets: int = 1 << 16
    prior_per_bucket: float = 10.0
    seed: int = 0
    min_evidence: float = 5.0
    junk_recall: float = 0.95
    good_loss: float = 0.002


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Sample ``fraction`` of the rows, rounded up, favouring texts that resemble ``target``.

    Each row gets ``n_tokens``, ``log_weight``, ``draw`` (the log weight plus noise) and ``kept``.
    The raw model is fitted on the full text of every row in ``docs``. Tokens are case-sensitive
    runs of letters and digits, or runs of punctuation. Features are unigrams and bigrams; all
    bigrams of two identical tokens map to a single feature.

    Null and empty texts have log weight 0, as do all texts if the target is empty. The noise is a
    hash of id and text, so ids may be null or duplicated and task retries are deterministic.
    Duplicate rows tie, and are kept or dropped together. Other columns are ignored, and empty input
    produces empty output.
    """
    weights = _compute_importance_weights(docs, target, config)
    return _mark_top_k(weights, math.ceil(min(fraction, 1) * weights.count()))


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_target_documents: int = 100_000,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Resample using the documents whose ``quality`` is 1 in ``labels`` as the target.

    The target is a sample of at most ``max_target_documents`` of them. The output sample size is
    the number of rows that reach the weight threshold separating good from bad labelled documents,
    and is at least the number of rows with a non-negative log weight. Null labels are ignored, and
    conflicting labels resolve to 1. Every row is kept unless both classes are present.
    """
    doc_labels = settle(aggregate_labels(labels, "quality"))
    target = sample_labelled_texts(
        select_utf8_texts(docs), doc_labels.filter("label"), max_target_documents
    )
    weights = _compute_importance_weights(docs, target, config)
    return _mark_top_k(weights, _estimate_sample_size(weights, doc_labels, config))


def _compute_importance_weights(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Compute each row's ``log_weight``, ``draw`` and ``rank_key``, which sorts like ``draw``."""
    texts = select_utf8_texts(docs)
    raw_counts = _count_features(texts, config.buckets) + 1
    raw_model = raw_counts / raw_counts.sum()
    target_counts = _count_features(select_utf8_texts(target), config.buckets)
    log_ratios = np.log(_fit_target_model(target_counts, raw_model, config) / raw_model)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            features, offsets = _extract_hashed_features(chunk_texts, config.buckets)
            log_weights = segment_sums(log_ratios[features].sum(axis=0), offsets)
            draws = log_weights + _gumbel_noise(
                chunk["row_key"].to_numpy(), config.seed
            )
            yield build_keyed_batch(
                chunk,
                n_tokens=np.diff(offsets),
                log_weight=log_weights,
                draw=draws,
                rank_key=_to_sortable_ints(draws),
            )

    return settle(texts.mapInArrow(compute_weights, _WEIGHTS_DDL))


def _fit_target_model(
    counts: np.ndarray, raw_model: np.ndarray, config: ResamplingConfig
) -> np.ndarray:
    """Estimate each bucket's probability under the target model.

    Counts that do not differ significantly from the raw model are pooled and redistributed in
    proportion to it.
    """
    expected = counts.sum() * raw_model
    is_noise = np.abs(counts - expected) <= config.min_evidence * np.sqrt(expected)
    fitted = counts.astype(np.float64)
    fitted[is_noise] = (
        counts[is_noise].sum() * raw_model[is_noise] / raw_model[is_noise].sum()
    )
    fitted += config.prior_per_bucket * (np.count_nonzero(~is_noise) + 1) * raw_model
    return fitted / fitted.sum()


def _estimate_sample_size(
    weights: DataFrame, doc_labels: DataFrame, config: ResamplingConfig
) -> int:
    """Count the rows that reach a weight threshold derived from the labels.

    The threshold excludes most bad documents, but is lowered if needed to keep nearly all good
    ones, and is never above a log weight of 0.
    """
    binned = weights.selectExpr("doc_id", f"{_WEIGHT_BIN_SQL} AS grade")
    labelled = binned.distinct().join(doc_labels.hint("merge"), "doc_id")
    histogram = labelled.groupBy("grade", "label").count().toArrow()
    bins, is_good, counts = (column.to_numpy() for column in histogram)
    if is_good.all() or not is_good.any():
        return weights.count()

    def quantile(mask: np.ndarray, q: float) -> int:
        return np.quantile(bins[mask], q, weights=counts[mask], method="inverted_cdf")

    min_bin = min(
        quantile(~is_good, config.junk_recall) + 1,
        quantile(is_good, config.good_loss),
        0,
    )
    return binned.filter(f"grade >= {min_bin}").count()


def _mark_top_k(weights: DataFrame, sample_size: int) -> DataFrame:
    """Add a ``kept`` column that flags the ``sample_size`` rows with the highest ``draw``."""
    is_kept = (
        F.col("rank_key") >= _find_kth_largest(weights, sample_size)
        if sample_size
        else F.lit(False)
    )
    return weights.withColumn("kept", is_kept).drop("rank_key")


def _extract_hashed_features(
    texts: TextBuffer, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram bucket of each token, and the token offsets of each row."""
    is_word = texts.is_word()
    runs = zip(texts.runs(is_word), texts.runs(~is_word & ~texts.is_space()))
    starts, ends = (
        np.sort(np.concatenate(positions), kind="stable") for positions in runs
    )
    tokens = RollingHash(texts.data).of(starts, ends)
    offsets = np.searchsorted(starts, texts.bounds)
    prev_tokens = np.append(np.uint64(0), tokens)
    prev_tokens[offsets] = 0
    bigrams = np.where(
        prev_tokens[:-1] == tokens, 0, mix64(3 * prev_tokens[:-1] + tokens)
    )
    return ((np.stack([tokens, bigrams]) >> 32) * n_buckets >> 32).astype(
        np.int64
    ), offsets


def _count_features(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count features per bucket. Each task pre-aggregates, emitting at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for _, chunk_texts in iter_text_chunks(batches):
            counts += np.bincount(
                _extract_hashed_features(chunk_texts, n_buckets)[0].ravel(),
                minlength=n_buckets,
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.expr("sum(count) AS count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )


def _gumbel_noise(row_keys: np.ndarray, seed: int) -> np.ndarray:
    uniform = ((mix64((row_keys ^ seed).view(np.uint64)) >> 12) + 0.5) / 2**52
    return -np.log(-np.log(uniform))


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.int64)
    return np.where(bits < 0, bits ^ np.iinfo(np.int64).max, bits)


def _find_kth_largest(df: DataFrame, k: int) -> int:
    """Find the k-th largest ``rank_key`` by radix select on bounded histograms, avoiding a sort."""
    key = F.col("rank_key")
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        prefix = F.shiftright(key, shift)
        for value, size in sorted(df.groupBy(prefix).count().collect(), reverse=True):
            if k <= size:
                break
            k -= size
        df = df.filter(prefix == value)
    return value
