"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the output of the previous stage and reads the full text of each document. All
stages but the last return a subset of their input rows unchanged, so nulls and extra columns pass
through. Empty input produces empty output. Each stage's docstring describes how it handles null and
empty texts, null ids and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmap.llm import bpe
from dwellmap.llm.decontamination import find_contamination
from dwellmap.llm.exact_dedup import drop_exact_duplicates
from dwellmap.llm.frames import limit_arrow_batch_size, drop_documents
from dwellmap.llm.near_dedup import find_near_duplicates
from dwellmap.llm.quality import resample_by_labels
from dwellmap.llm.queries import BPE_FILE, get_tokenizer_path
from dwellmap.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from dwellmap.primitives.scratch import scratch_scope, get_checkpoint_dir
from dwellmap.sources.files import ManagedFolder
from dwellmap.sources.parquet import load


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, weighted towards those that resemble the ones labelled as good.

    The sample size is the number of good documents estimated from the labels. Null and empty texts
    get a neutral weight, rows with a null id are treated as unlabelled, and duplicate rows are kept
    or dropped together.
    """
    limit_arrow_batch_size(spark)
    sampling_results = resample_by_labels(docs, load(spark, sf_dir, LABELS))
    return drop_documents(docs, sampling_results.filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id.

    Null and empty texts compare equal, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id in each cluster.

    Clusters are linked at a similarity threshold of 0.8 on five-word shingles. Rows with no words
    or a null id are kept, and duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return drop_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, or all of a short one.

    Null and empty texts are kept, null ids don't affect the result, and duplicate rows are kept or
    dropped together.
    """
    limit_arrow_batch_size(spark)
    contamination = find_contamination(docs, load(spark, sf_dir, BENCHMARK))
    return drop_documents(docs, contamination.filter("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, token ``ids`` and a hash of the decoded text.

    Null and empty texts produce no tokens, a null ``doc_id`` stays null, and duplicate rows are
    each encoded.
    """
    limit_arrow_batch_size(spark)
    vocabulary = bpe.BpeVocabulary.from_file(get_tokenizer_path(BPE_FILE))
    # Workers are shared with the other stages, so don't leave the word cache in their memory.
    return bpe.encode(docs, vocabulary, with_decoded=True, keep_words=False).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", select_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Once a stage's output is written, its scratch tables and the previous checkpoint are deleted.
    """
    docs = load(spark, sf_dir, DOCUMENTS)
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ManagedFolder(
            spark, get_checkpoint_dir(spark), f"dwellmap-{name}-"
        )
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(checkpoint.path)
        checkpoint.remove_at_exit()
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.schema(result.schema).parquet(checkpoint.path)
        previous_checkpoint = checkpoint
    return docs
