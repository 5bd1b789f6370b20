import json
import random
import tracemalloc
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from dwellmap.llm.bpe import BpeVocabulary, decode, encode
from dwellmap.llm.bpe_merges import MergeTable
from dwellmap.llm.queries import BPE_FILE, get_tokenizer_path
from tests.llm.support import documents, count_values
from tests.support import make_df

BYTE_BPE_FILE = "byte_bpe_50k.json"


def make_garbled_texts() -> list[str]:
    """Generate synthetic, deliberately garbled texts from edge-case characters."""
    rng = random.Random(8)
    symbols = [*"aaAeE'stΣİßǅ1²٣.!  \n\t\r\x1c\x85\xa0́ 　​あ한🙂", "<|endoftext|>"]
    random_chars = [chr(code) for code in rng.sample(range(0xE000, 0x20000), 40)]
    return [
        "".join(rng.choices(symbols * 4 + random_chars, k=60)) for _ in range(300)
    ] + ["!" * 5000]


@pytest.mark.parametrize("name", [BPE_FILE, BYTE_BPE_FILE])
def test_ids_and_decoded_texts_match_tokenizers_library(spark, rows, name):
    rows = rows + list(enumerate(make_garbled_texts(), 1000))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, text in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids]
    )
    vocabulary = BpeVocabulary.from_file(get_tokenizer_path(name))
    actual = encode(documents(spark, rows), vocabulary, with_decoded=True)
    assert count_values(actual, "doc_id", "ids", "decoded") == expected


def test_byte_level_vocabulary_round_trips_all_texts(docs, rows, no_docs):
    vocabulary = BpeVocabulary.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    actual = count_values(
        decode(encode(docs, vocabulary), vocabulary), "doc_id", "decoded"
    )
    assert actual == Counter((doc_id, text or "") for doc_id, text in rows)
    assert decode(encode(no_docs, vocabulary), vocabulary).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    vocabulary = BpeVocabulary.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    token_id = vocabulary.tokens.index("a")
    rows = [(1, 0, None), (2, 0, []), (3, 0, [token_id, None, -4, 10**6, token_id])]
    encoded = make_df(spark, "doc_id bigint, row_key bigint, ids array<int>", rows)
    actual = count_values(decode(encoded, vocabulary), "doc_id", "decoded")
    assert actual == Counter([(1, None), (2, ""), (3, "aa")])


def random_merges(rng: random.Random) -> list[tuple[int, int, int]]:
    """Generate 14 random merge rules over the symbols 0 and 1."""
    token_strings, merges = ["0", "1"], []
    while len(merges) < 14:
        left, right = rng.choices(range(len(token_strings)), k=2)
        if (
            merged := token_strings[left] + token_strings[right]
        ) not in token_strings and len(merged) < 7:
            merges.append((left, right, len(token_strings)))
            token_strings.append(merged)
    return merges


def merged_in_order(
    merges: list[tuple[int, int, int]], word: Sequence[int]
) -> list[int]:
    tokens = bytes(word)
    for left, right, token in merges:
        tokens = tokens.replace(bytes([left, right]), bytes([token]))
    return list(tokens)


def encode_words(table: MergeTable, words: list[Sequence[int]]) -> list[list[int]]:
    packed = table.encode(np.concatenate(words), np.cumsum([0, *map(len, words)]))
    return [np.frombuffer(word, np.int32).tolist() for word in packed]


@pytest.mark.parametrize("seed", range(20))
def test_speculate_flags_exactly_the_words_with_wrong_greedy_tokens(seed):
    merges = random_merges(random.Random(seed))
    table = MergeTable(np.array(merges), 16)
    apply_merges = partial(merged_in_order, merges)
    words = [word for size in range(1, 10) for word in product([0, 1], repeat=size)]
    symbols = np.concatenate(words)
    offsets = np.cumsum([0, *map(len, words)])
    tokens, token_offsets, failed_indices = table.speculate(symbols, offsets)
    greedy_tokens = [part.tolist() for part in np.split(tokens, token_offsets[1:-1])]
    assert failed_indices.tolist() == [
        n for n, word in enumerate(words) if greedy_tokens[n] != apply_merges(word)
    ]
    assert encode_words(table, words) == list(map(apply_merges, words))


@pytest.mark.parametrize("seed", range(20))
def test_words_spanning_multiple_blocks_match_reference(seed):
    rng = random.Random(seed)
    merges = random_merges(rng)
    words = [
        rng.choices([0, 1], k=rng.choice([1, 3, 7, 8, 150])) for _ in range(12)
    ] + [[0] * 99]
    table = MergeTable(np.array(merges), 16, block=7)
    assert encode_words(table, words) == [
        merged_in_order(merges, word) for word in words
    ]


def test_last_symbol_can_change_tokens_in_all_earlier_blocks():
    # Adjacent symbols merge right to left, so the word length determines which ones are paired.
    merges = [(left, left + 1, 200 - left) for left in reversed(range(100))]
    words = [list(range(size)) for size in (80, 81)]
    table = MergeTable(np.array(merges), 201, block=10)
    assert encode_words(table, words) == [
        merged_in_order(merges, word) for word in words
    ]


def test_peak_memory_is_bounded_for_very_long_word():
    rng = random.Random(3)
    merges = random_merges(rng)
    word = rng.choices([0, 1], k=200_000)
    table = MergeTable(np.array(merges), 16, block=2_000)
    symbols = np.array(word)
    table.encode(symbols[:9], np.array([0, 9]))
    tracemalloc.start()
    (packed,) = table.encode(symbols, np.array([0, len(word)]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.frombuffer(packed, np.int32).tolist() == merged_in_order(merges, word)
    assert peak_bytes < 10 * len(word)


def test_megabyte_without_spaces_matches_tokenizers_library(spark):
    word = "".join(random.Random(5).choices("etaoinshrdlu", k=1 << 20))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    vocabulary = BpeVocabulary.from_file(get_tokenizer_path(BPE_FILE))
    actual = (
        encode(documents(spark, [(1, word)]), vocabulary, keep_words=False).first().ids
    )
    assert actual == tokenizer.encode(word, add_special_tokens=False).ids


def test_rejects_unsupported_tokenizer_setting(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add_prefix_space"):
        BpeVocabulary.from_file(str(tmp_path / "spaced.json"))
