import hashlib
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellmap.llm.exact_dedup import DedupBatch, DedupSnapshot, find_exact_duplicates
from dwellmap.llm.fuse_filter import FuseFilter
from tests.llm.support import documents, id_order, count_values


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size + 100_000, np.uint64)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.3 / 256
    assert size < 100_000 or len(fuse_filter.slots) < 1.2 * size


def test_duplicate_groups_match_brute_force_on_edge_cases(docs, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for keep_id in [min(ids, key=id_order)]
        for doc_id in ids
    )
    actual = find_exact_duplicates(docs, batches=3)
    assert (
        count_values(actual, "doc_id", "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()


def test_saved_snapshot_prefilters_batch_and_verifies_matches_by_content(
    spark, tmp_path
):
    existing_rows = [(1000 + n, f"old {n}") for n in range(300)]
    DedupBatch(documents(spark, existing_rows)).seal().save(str(tmp_path / "first"))
    snapshot = DedupSnapshot.load(spark, str(tmp_path / "first"))
    # Simulate a hash collision by replacing one entry's text.
    tampered_entries = snapshot.entries.withColumn(
        "text", F.expr("IF(text = 'old 8', 'forged', text)")
    )

    new_rows = [
        (1, "old\t7"),
        (2, "old 8"),
        (3, "new 5"),
        *((n, f"new {n}") for n in range(5, 400)),
    ]
    batch = DedupBatch(
        documents(spark, new_rows), [replace(snapshot, entries=tampered_entries)]
    )
    decisions = count_values(
        batch.decisions().filter("doc_id <= 5"), "doc_id", "keep_id", "kept"
    )
    assert decisions == Counter(
        [(1, 1007, False), (2, 2, True), (3, 3, True), (5, 3, False)]
    )
    assert 2 <= snapshot.screen(batch.groups).count() < 12
