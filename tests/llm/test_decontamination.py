import random
import re
from collections import Counter
from itertools import count, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmap.llm.decontamination import (
    TilingConfig,
    find_benchmark_matches,
    find_contamination,
)
from dwellmap.llm.tables import BENCHMARK
from dwellmap.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    documents,
    random_text,
    count_values,
    random_chinese_text,
    words,
)
from tests.support import make_df

TOKENS = st.lists(st.integers(0, 2), max_size=25)


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []

    def get_match_length(starts: tuple[int, int]) -> int:
        return next(n for n in count() if pattern[starts[0] + n] != text[starts[1] + n])

    while True:
        pattern_start, text_start = max(
            product(range(len(pattern)), range(len(text))), key=get_match_length
        )
        if (length := get_match_length((pattern_start, text_start))) < min_match:
            return tiles
        tiles.append((pattern_start, text_start, length))
        pattern[pattern_start : pattern_start + length] = ["marked in pattern"] * length
        text[text_start : text_start + length] = ["marked in text"] * length


@settings(deadline=None, database=None, derandomize=True)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_match):
    actual = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_tiles(pattern, text, min_match)


def test_detects_reordered_and_partial_items_among_edge_case_rows(spark, rows):
    rng = random.Random(6)
    item = words(rng, 40)
    chunks = [" ".join(item[start : start + 14]) for start in (28, 14, 0)]
    contaminated_rows = [
        (900, f"{random_text(rng, 3000)} {' '.join(item)}"),
        (
            901,
            f"{chunks[0].replace('é', 'É')}! {random_text(rng, 2)} “{chunks[1]}”\n{chunks[2]}.",
        ),
        (902, " ".join(item[:20])),
        (902, " ".join(item[:20])),
        (None, " ".join(item[10:])),
    ]
    clean_rows = [
        *rows,
        (903, " ".join(item[:19] * 3)),
        (904, " ".join(reversed(item))),
    ]
    items = [(2, " ".join(item))] * 2 + [(3, ", ".join(item)), (4, None), (None, "?!")]
    actual = find_contamination(
        documents(spark, clean_rows + contaminated_rows),
        make_df(spark, BENCHMARK, items),
    )

    expected = Counter((doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows)
    coverages = zip(contaminated_rows, [1.0, 1.0, 0.5, 0.5, 0.75])
    expected.update(
        (doc_id, True, 2, 2, coverage) for (doc_id, _), coverage in coverages
    )
    assert (
        count_values(actual, "doc_id", "contaminated", "n_items", "item_id", "coverage")
        == expected
    )


def test_seed_and_common_phrase_pruning_misses_no_matches(spark):
    rng = random.Random(7)
    phrases = [" ".join(words(rng, rng.randint(3, 9))) for _ in range(30)]
    weights = [1 / rank for rank in range(1, 31)]
    items = [(n, " ".join(rng.choices(phrases, weights, k=4))) for n in range(25)]
    rows = [(n, " ".join(rng.choices(phrases, weights, k=6))) for n in range(25)]
    expected = Counter()
    for (doc_id, text), (item_id, item) in product(rows, items):
        pattern = re.findall(r"\w+", item)
        num_covered = sum(
            tile[2] for tile in brute_force_tiles(pattern, text.split(), 4)
        )
        if 2 * num_covered >= len(pattern) and num_covered >= 10:
            expected[doc_id, item_id, num_covered / len(pattern)] += 1
    config = TilingConfig(stock_items=4)
    actual = find_benchmark_matches(
        documents(spark, rows), make_df(spark, BENCHMARK, items), config
    )
    assert (
        count_values(actual, "doc_id", "item_id", "coverage") == expected
        and len(expected) > 30
    )


def test_detects_short_and_unspaced_items_but_not_partial_short_items(spark):
    rng = random.Random(8)
    clause = random_chinese_text(rng, 6).replace("。", "，")
    items = [
        clause,
        "Red dwarf star",
        "What is the name of the largest moon of Saturn?",
    ]
    texts = [
        random_chinese_text(rng, 9)
        + clause[26:]
        + clause[:26].replace("，", " ")
        + random_chinese_text(rng, 2),
        "It is a red dwarf star, they said.",
        "Quiz: what is the name of the largest moon of Saturn",
        "He asked what is the name of the dog next door.",
        f"A red star, a dwarf star and a red dwarf. {random_chinese_text(rng, 50)}",
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, BENCHMARK, enumerate(items))
    actual = count_values(
        find_contamination(docs, benchmark).filter("contaminated"), "doc_id", "item_id"
    )
    assert actual == Counter([(0, 0), (1, 1), (2, 2)])


def test_empty_benchmark_flags_no_documents(spark, docs, rows):
    actual = find_contamination(docs, make_df(spark, BENCHMARK, []))
    assert count_values(actual, "contaminated") == {(False,): len(rows)}


def test_empty_input_returns_no_rows(spark, no_docs):
    assert find_contamination(
        no_docs, make_df(spark, BENCHMARK, [(1, "a b c d e")])
    ).isEmpty()
