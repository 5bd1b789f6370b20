import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmap.llm import bwt
from dwellmap.llm.arrays import TextBuffer
from dwellmap.llm.suffix_dedup import MergeLayout, remove_repeated_bytes
from tests.llm.support import documents, count_values

STRINGS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=30).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)
COLUMNS = "doc_id", "n_bytes", "n_removed", "removed", "kept"


def brute_force_suffix_dedup(rows, window_size: int) -> Counter:
    def iter_windows(data: bytes):
        return (
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        window for _, data in encoded for window in iter_windows(data)
    )
    results = Counter()
    for doc_id, data in encoded:
        keep_mask = bytearray(b"\1" * len(data))
        for start, window in enumerate(iter_windows(data)):
            if window_counts[window] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        removed_spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results[
            doc_id,
            len(data),
            keep_mask.count(0),
            removed_spans,
            bytes(compress(data, keep_mask)),
        ] += 1
    return results


@settings(deadline=None, database=None, derandomize=True)
@given(SHARDS, st.integers(1, 35))
def test_bwt_merge_order_and_lcp_match_full_suffix_sort(shards, depth):
    merged = bwt.BwtMerge(
        [bwt.transform(TextBuffer.of(pa.array(shard))) for shard in shards], depth
    )
    strings = [string for shard in shards for string in shard]
    positions = list(zip(*merged.locate()))
    assert sorted(positions) == [
        (n, offset) for n, s in enumerate(strings) for offset in range(len(s) + 1)
    ]
    prefixes = [
        strings[n][offset : offset + depth]
        for _, (n, offset) in sorted(zip(merged.block, positions))
    ]
    assert prefixes == sorted(prefixes)
    assert list(merged.common[1:]) == [
        len(os.path.commonprefix(p)) for p in pairwise(prefixes)
    ]


def test_edge_cases_match_brute_force(docs, rows):
    assert count_values(
        remove_repeated_bytes(docs), *COLUMNS
    ) == brute_force_suffix_dedup(rows, 200)


def test_skewed_anchors_and_many_small_merges_match_brute_force(spark):
    rng = random.Random(3)

    def random_string(size: int) -> str:
        return "".join(rng.choices("abé", k=size))

    passage = random_string(40)
    texts = [
        random_string(rng.randrange(41))
        + passage[rng.randrange(26) :]
        + random_string(9)
        for _ in range(90)
    ]
    texts += ["c" * 24, "d" * 25, "efg" * 9, "h" * 3000]
    texts += ["ijklmnopqrst" * 2, "ijklmnopqrst", passage]
    rows = list(enumerate(texts + texts[:20]))
    layout = MergeLayout(merge_bytes=2000, shards=3, crowd=3)
    result_df = remove_repeated_bytes(documents(spark, rows), 24, layout)
    assert count_values(result_df, *COLUMNS) == brute_force_suffix_dedup(rows, 24)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_bytes(no_docs).isEmpty()
