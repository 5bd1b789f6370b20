import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dwellmap.llm.frames import settle
from dwellmap.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import documents, random_text, count_values, words
from tests.support import make_arrow_table


def write_corpus(corpus_dir, **rows_by_table) -> str:
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        rows = (
            dict(zip(table.columns, row)) for row in rows_by_table.get(table.name, [])
        )
        pq.write_table(
            make_arrow_table(table, rows), corpus_dir / f"{table.name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, rows, tmp_path_factory):
    """Each stage's output for a corpus with edge cases, low-quality text and a leaked benchmark item."""
    rng = random.Random(13)
    leaked_text = random_text(rng, 4)
    junk_rows = [(1000 + n, "### ".join(words(rng, 3000)).upper()) for n in range(100)]
    good_rows = [(2000 + n, random_text(rng, 10)) for n in range(200)] + [
        (3000, f"{random_text(rng, 9)}\n{leaked_text}")
    ]
    labels = [(n, 0, None) for n, _ in junk_rows] + [
        (n, 1, None) for n, _ in good_rows + rows
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), labels=labels, benchmark=[(1, leaked_text)]
    )
    results = {"input": (docs := documents(spark, rows + junk_rows + good_rows))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = settle(stage(spark, docs, corpus_dir))
    return results


def get_dropped_ids(stages, before: str, after: str) -> Counter:
    rows_before, rows_after = (
        count_values(stages[name], "*") for name in (before, after)
    )
    assert (
        stages[after].columns == stages["input"].columns and rows_after <= rows_before
    )
    return Counter(row[0] for row in (rows_before - rows_after).elements())


def test_quality_stage_drops_only_low_quality_documents(stages):
    dropped_ids = get_dropped_ids(stages, "input", "quality")
    assert set(dropped_ids) <= set(range(1000, 1100)) and len(dropped_ids) > 70


def test_exact_dedup_keeps_one_row_per_text(stages):
    assert get_dropped_ids(stages, "quality", "exact_dedup") == Counter(
        [2, 4, None, 10, 300, None, 12]
    )


def test_near_dedup_keeps_one_row_per_cluster(stages):
    dropped_ids = set(get_dropped_ids(stages, "exact_dedup", "near_dedup"))
    assert {6, 301, 302} <= dropped_ids <= {6, 301, 302, 303, 304}


def test_decontamination_drops_document_with_leaked_benchmark_item(stages):
    assert get_dropped_ids(stages, "near_dedup", "decontamination") == Counter([3000])


def test_bpe_encodes_all_remaining_documents(stages):
    assert count_values(stages["bpe"], "doc_id") == count_values(
        stages["decontamination"], "doc_id"
    )
    assert count_values(stages["bpe"].filter("n_tokens = 0"), "doc_id") == Counter(
        [(1,), (3,)]
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
