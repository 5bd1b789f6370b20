"""Encode and decode documents with a byte-level BPE tokenizer file.

Each task splits its texts into words, encodes uncached words with a ``MergeTable``, and gathers the
token ids into arrays. No shuffle is needed. The tokenizers library supplies only the file's
normalizer and pre-tokenizer, so that Unicode character classification matches that library exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dwellmap.llm.arrays import (
    TextBuffer,
    build_keyed_batch,
    build_list_array,
    iter_text_chunks,
)
from dwellmap.llm.bpe_merges import MergeTable
from dwellmap.llm.frames import ROW_KEY, ROW_KEY_DDL, select_utf8_texts

# In a byte-level vocabulary, printable bytes map to themselves and the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}

_UNSUPPORTED_SETTINGS = (
    """dropout continuing_subword_prefix ignore_merges add_prefix_space
    single_word lstrip rstrip normalized strip_left strip_right prepend""".split()
)
# Per-worker (cache size, chunk size) in bytes, with and without ``keep_words``.
_ROOMY = (200 << 20, 1 << 21)
_FRUGAL = (24 << 20, 1 << 19)
# Memory overhead of a cache entry, excluding the word's characters and token ids.
_CACHE_ENTRY_BYTES = 120


@dataclass(frozen=True)
class BpeVocabulary:
    """Tokenizer data needed by tasks; ``rules`` is the tokenizer JSON without vocab and merges."""

    tokens: list[str]
    merges: np.ndarray
    special_ids: dict[str, int]
    word_end: str
    decodes_bytes: bool
    rules: str

    @classmethod
    def from_file(cls, path: str) -> BpeVocabulary:
        """Load a JSON file in the tokenizers library's format on the driver.

        Truncation, padding and post-processing are ignored. Raises ``ValueError`` if the file isn't
        byte-level BPE, or has a setting that prevents words from being encoded independently.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder_type = (config["decoder"] or {}).get("type")
        vocab = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        is_byte_level = all(
            char in vocab and char + word_end in vocab for char in _CHAR_TO_BYTE
        )
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is no byte-level BPE tokenizer")
        stripped_config = config | {"model": model | {"vocab": {}, "merges": []}}
        rules = json.dumps(stripped_config | {"decoder": None, "post_processor": None})
        json.loads(rules, object_hook=_validate_settings)

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_ids).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        merge_rows = np.array(merges, np.int32).reshape(-1, 3)
        return cls(
            tokens, merge_rows, special_ids, word_end, decoder_type is not None, rules
        )


def encode(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    with_decoded: bool = False,
    keep_words: bool = True,
) -> DataFrame:
    """Return each row's token ``ids``; ``with_decoded`` adds the ``decoded`` text in the same pass.

    Special tokens that appear in the text are recognized, but none are added. With ``keep_words``,
    workers use a larger word cache and reuse it across tasks, which is faster but takes more
    memory; the results are the same.

    Null and empty texts produce no tokens, and long texts and words are never truncated. Rows are
    encoded independently, so null or duplicate document ids and duplicate rows are allowed. Other
    columns are ignored, and empty input gives empty output.
    """
    # Each Python worker reuses its own copy of a broadcast value across tasks. Storing the encoder
    # there lets its word cache outlive a partition. Results never depend on the cache.
    worker_state = docs.sparkSession.sparkContext.broadcast([])
    max_cache_bytes, chunk_bytes = _ROOMY if keep_words else _FRUGAL

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs = worker_state.value if keep_words else []
        if not codecs:
            codecs.extend([_Encoder(vocabulary, max_cache_bytes), _Decoder(vocabulary)])
        encoder, decoder = codecs
        for chunk, texts in iter_text_chunks(batches, chunk_bytes):
            ids = encoder.encode(texts)
            extra_columns = {"decoded": decoder.decode(ids)} if with_decoded else {}
            yield build_keyed_batch(chunk, ids=ids, **extra_columns)

    columns_ddl = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return select_utf8_texts(docs).mapInArrow(
        encode_batches, f"{ROW_KEY_DDL}, {columns_ddl}"
    )


def decode(encoded_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Return the ``decoded`` text for each row produced by ``encode``, including special tokens.

    A byte-level decoder concatenates the tokens' bytes; without a decoder, the raw token strings
    are joined with spaces. Null and unknown ids are skipped, and a null list stays null.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(vocabulary)
        for batch in batches:
            yield build_keyed_batch(batch, decoded=decoder.decode(batch["ids"]))

    ids_df = encoded_df.select(*ROW_KEY, "ids")
    return ids_df.mapInArrow(decode_batches, f"{ROW_KEY_DDL}, decoded string")


def _validate_settings(settings: dict) -> dict:
    if unsupported := [name for name in _UNSUPPORTED_SETTINGS if settings.get(name)]:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
    return settings


class _Encoder:
    """Text encoder that caches each word's token ids in about ``max_cache_bytes`` of memory."""

    def __init__(self, vocabulary: BpeVocabulary, max_cache_bytes: int) -> None:
        self._most_bytes = max_cache_bytes
        tokenizer = Tokenizer.from_str(vocabulary.rules)
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = MergeTable(vocabulary.merges, len(vocabulary.tokens))

        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._special_ids = vocabulary.special_ids
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        self._inner_ids, self._last_ids = np.zeros((2, 0x200), np.int32)
        for char in _CHAR_TO_BYTE:
            self._inner_ids[ord(char)] = token_to_id[char]
            self._last_ids[ord(char)] = token_to_id[char + vocabulary.word_end]
        self._forget()

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        words, word_indices, bounds = texts.split(_find_word_starts(texts))
        self._learn([word for word in words if word not in self._words])
        packed_ids = pa.array([self._words[word] for word in words], pa.large_binary())
        if self._held_bytes > self._most_bytes:
            self._forget()
        id_buffer = TextBuffer.of(packed_ids.take(word_indices))
        return build_list_array(
            id_buffer.bounds[bounds] // 4, id_buffer.data.view(np.int32)
        )

    def _forget(self) -> None:
        self._held_bytes = 0
        self._words: dict[str, bytes] = {}
        self._parts: dict[str | int, bytes] = {
            token_id: np.int32(token_id).tobytes()
            for token_id in self._special_ids.values()
        }

    def _learn(self, words: list[str]) -> None:
        word_parts = list(map(self._split, words))
        uncached = list(
            {part for parts in word_parts for part in parts if part not in self._parts}
        )
        code_points = np.frombuffer("".join(uncached).encode("utf-16-le"), "<u2")
        bounds = np.cumsum([0, *map(len, uncached)])
        symbols = self._inner_ids[code_points]
        symbols[bounds[1:] - 1] = self._last_ids[code_points[bounds[1:] - 1]]
        self._remember(self._parts, uncached, self._merges.encode(symbols, bounds))
        get_ids = self._parts.__getitem__
        self._remember(
            self._words, words, [b"".join(map(get_ids, parts)) for parts in word_parts]
        )

    def _remember(self, cache: dict, words: list[str], ids: list[bytes]) -> None:
        cache.update(zip(words, ids))
        self._held_bytes += (
            _CACHE_ENTRY_BYTES * len(words) + sum(map(len, words)) + sum(map(len, ids))
        )

    def _split(self, word: str) -> list[str | int]:
        """Split a word into pre-tokens and the ids of any special tokens between them."""
        parts: list[str | int] = []
        for segment in self._special.split(word):
            if segment in self._special_ids:
                parts.append(self._special_ids[segment])
            else:
                parts += [
                    part for part, _ in self._pre_tokenise(self._normalise(segment))
                ]
        return parts


def _find_word_starts(texts: TextBuffer) -> np.ndarray:
    """Mark ASCII whitespace after known non-whitespace, a boundary that no pre-token crosses."""
    is_space = texts.is_space()
    is_start = is_space.copy()
    is_start[1:] &= ~is_space[:-1]
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two bytes long) or E1 to E3 (three bytes).
    is_start[2:] &= texts.data[:-2] != 0xC2
    is_start[3:] &= texts.data[:-3] - 0xE1 > 2
    return is_start


class _Decoder:
    def __init__(self, vocabulary: BpeVocabulary) -> None:
        def token_to_bytes(token: str) -> bytes:
            if vocabulary.decodes_bytes and all(
                char in _CHAR_TO_BYTE for char in token
            ):
                return bytes(map(_CHAR_TO_BYTE.get, token))
            return token.encode()

        self._spellings = pa.array(map(token_to_bytes, vocabulary.tokens), pa.binary())
        self._separator = b"" if vocabulary.decodes_bytes else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        invalid_indices = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        token_bytes = self._spellings.take(np.delete(ids, invalid_indices))
        token_lists = build_list_array(
            bounds - np.searchsorted(invalid_indices, bounds), token_bytes
        )
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        texts = [text.decode(errors="replace") for text in joined]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())
