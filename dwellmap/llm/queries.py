"""Queries that run each text operator with production settings on a folder's full ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmap.llm import bpe
from dwellmap.llm.decontamination import find_contamination
from dwellmap.llm.exact_dedup import find_exact_duplicates
from dwellmap.llm.line_dedup import drop_template_lines
from dwellmap.llm.minhash import MinHashConfig
from dwellmap.llm.near_dedup import find_near_duplicates
from dwellmap.llm.quality import resample_by_labels
from dwellmap.llm.search import SearchIndex
from dwellmap.llm.span_dedup import remove_repeated_spans
from dwellmap.llm.suffix_dedup import remove_repeated_bytes
from dwellmap.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from dwellmap.llm.token_counts import UnigramVocabulary, count_tokens
from dwellmap.llm.toxicity import fit_toxicity
from dwellmap.sources.parquet import load

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
_IS_HELD_OUT = "coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2, false)"


def get_tokenizer_path(name: str, tokenizer_folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_folder``, defaulting to $TOKENIZER_DIR."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and flag the documents to keep."""
    return find_exact_duplicates(load(spark, folder, DOCUMENTS)).drop("row_key")


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and count the bytes removed."""
    return remove_repeated_spans(load(spark, folder, DOCUMENTS)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "text",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a toxicity model trained on the labels of 75% of the ids."""
    docs = load(spark, folder, DOCUMENTS)
    model = fit_toxicity(
        docs, load(spark, folder, LABELS).filter(f"NOT {_IS_HELD_OUT}")
    )
    return model.score(docs, TOXICITY_THRESHOLD).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "CAST(size(offending) AS BIGINT) AS n_offending_sentences",
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its similarity to those labelled good and flag the sampled ones."""
    resampled = resample_by_labels(
        load(spark, folder, DOCUMENTS), load(spark, folder, LABELS)
    )
    return resampled.drop("row_key")


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_folder)
    )
    return count_tokens(load(spark, folder, DOCUMENTS), vocabulary).drop("row_key")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return drop_template_lines(load(spark, folder, DOCUMENTS)).drop("row_key")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = bpe.BpeVocabulary.from_file(
        get_tokenizer_path(BPE_FILE, tokenizer_folder)
    )
    return bpe.encode(
        load(spark, folder, DOCUMENTS), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    contamination = find_contamination(
        load(spark, folder, DOCUMENTS), load(spark, folder, BENCHMARK)
    )
    return contamination.drop("row_key")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates using four-word shingles and flag the documents to keep."""
    config = MinHashConfig(shingle_words=4)
    return find_near_duplicates(load(spark, folder, DOCUMENTS), config).drop("row_key")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return counts and a digest of the remainder."""
    return remove_repeated_bytes(
        load(spark, folder, DOCUMENTS), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = SearchIndex.build(load(spark, folder, DOCUMENTS))
    return index.search(load(spark, folder, BENCHMARK), limit=20)
