import hashlib
import shutil
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from dwellmap.llm import queries, queries_sql
from dwellmap.llm.span_dedup import SpanRules
from dwellmap.llm.token_counts import UnigramVocabulary
from tests.llm import test_line_dedup, test_span_dedup, test_token_counts
from tests.llm.support import count_values
from tests.support import assert_same_rows, get_dataset_path

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries_sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_search: queries_sql.BENCHMARK_SEARCH_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_dataset_path("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )


def test_toxicity_is_predicted_for_held_out_documents(spark):
    data_dir = get_dataset_path("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    test_set = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    true_positives = (test_set.predicted & test_set.toxic).sum()
    assert (
        true_positives / test_set.toxic.sum() > 0.9
        and true_positives / test_set.predicted.sum() > 0.85
    )


def copy_corpus_with_labels(source_dir: str, target_dir, transform) -> str:
    """Copy the corpus to ``target_dir``, applying ``transform`` to its labels, and return the path."""
    shutil.copy(f"{source_dir}/documents.parquet", target_dir)
    transform(pd.read_parquet(f"{source_dir}/labels.parquet")).to_parquet(
        target_dir / "labels.parquet"
    )
    return str(target_dir)


def test_held_out_labels_do_not_affect_toxicity_scores(spark, tmp_path):
    def flip_held_out_labels(labels: pd.DataFrame) -> pd.DataFrame:
        is_held_out = labels.doc_id.map(lambda n: zlib.crc32(b"%d" % n) % 4 == 2)
        return labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic))

    data_dirs = get_dataset_path("sf0.01"), copy_corpus_with_labels(
        get_dataset_path("sf0.01"), tmp_path, flip_held_out_labels
    )
    assert_same_rows(
        *(queries.toxicity_scores(spark, data_dir) for data_dir in data_dirs)
    )


def test_quality_sample_agrees_with_held_out_labels(spark, tmp_path):
    data_dir = get_dataset_path("sf0.1")
    training_dir = copy_corpus_with_labels(
        data_dir, tmp_path, lambda labels: labels[labels.doc_id % 4 > 0]
    )
    test_set = (
        queries.quality_sample(spark, training_dir).where("doc_id % 4 = 0").toPandas()
    )
    keep_rates = (
        test_set.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


@pytest.fixture(scope="module")
def small():
    """Return the path of the smallest dataset and its (doc_id, text) rows."""
    docs = pd.read_parquet(f"{get_dataset_path('sf0.001')}/documents.parquet")
    return get_dataset_path("sf0.001"), list(zip(docs.doc_id, docs.text))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_repeated_sentences_match_brute_force(spark, small):
    actual = queries.repeated_sentences(spark, small[0])
    assert count_values(
        actual, "doc_id", "text"
    ) == test_span_dedup.brute_force_span_dedup(small[1], SpanRules())
    assert actual.where("n_bytes - n_removed != octet_length(text)").isEmpty()


def test_boilerplate_lines_match_brute_force(spark, small):
    actual = queries.boilerplate_lines(spark, small[0])
    assert count_values(actual, "*") == test_line_dedup.brute_force_line_dedup(small[1])


def test_token_counts_match_reference_viterbi(spark, small):
    model_file = queries.get_tokenizer_path(queries.SENTENCEPIECE_FILE)
    scores = UnigramVocabulary.from_sentencepiece(model_file).scores
    expected = Counter(
        (n, test_token_counts.viterbi_count(f" {t}", scores)) for n, t in small[1]
    )
    assert (
        count_values(
            queries.unigram_token_counts(spark, small[0]), "doc_id", "n_tokens"
        )
        == expected
    )


def test_bpe_round_trip_digests_match_tokenizers_library(spark, small):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BPE_FILE))
    expected = []
    for doc_id, text in small[1]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(part.encode()) for part in hash_inputs))
        )
    assert_same_rows(queries.bpe_round_trip(spark, small[0]), expected)


def test_repeated_bytes_match_brute_force(spark, small):
    encoded = [(doc_id, text.encode()) for doc_id, text in small[1]]
    window_counts = Counter(
        text[n : n + 200] for _, text in encoded for n in range(len(text) - 199)
    )
    expected = []
    for doc_id, text in encoded:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - 199):
            if window_counts[text[start : start + 200]] > 1:
                removed_mask[start : start + 200] = b"\1" * 200
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                (b"\0" + removed_mask).count(b"\0\1"),
                sha256(retained_bytes),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, small[0]), expected)
