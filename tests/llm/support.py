"""Test helpers and a small corpus of edge-case rows. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Row = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ne ru sa ti vo bé ßu ño dra plen".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row_key size start end digest kept score node component tokens ids lines number leaf
    label document id_or_zero copies anchor seed item_id coverage ranges _lane a.b term whole code
    shard block rank position fault shape""".split()
# The Thue-Morse word and its complement, which collide under polynomial hashes modulo 2 ** 64.
HASH_COLLISION_TEXTS = [
    "".join(pair[n.bit_count() % 2] for n in range(1024)) for pair in ("ab", "ba")
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences with occasional line breaks."""
    sentences = (
        " ".join(words(rng, rng.randint(2, 18))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        text + rng.choice([". ", ". ", "? ", ".\n"]) for text in sentences
    ).strip()


def random_chinese_text(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences of Chinese characters."""
    chars = [chr(code) for code in range(0x4E00, 0x5600)]
    return "".join(
        "".join(rng.choices(chars, k=12)) + "。" for _ in range(num_sentences)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), num_edits):
        parts[index] = "".join(words(rng, 3))
    return " ".join(parts)


def make_edge_case_rows() -> list[Row]:
    """Build rows covering nulls, empty and long texts, duplicate ids, rows and texts, and shared passages."""
    rng = random.Random(1)
    original, duplicate_text, null_id_text, passage = (
        random_text(rng, 12) for _ in range(4)
    )
    rows: list[Row] = [
        (100 + n, random_text(rng, rng.randint(1, 15))) for n in range(20)
    ]
    rows += [
        (200 + n, f"{random_text(rng, 9)}\n{passage}\n{random_text(rng, 4)}")
        for n in range(6)
    ]
    rows += [(300 + n, replace_random_words(rng, original, n)) for n in range(8)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, None),
        (5, "One"),
        (6, "oNE"),
        (7, f"{random_text(rng, 7000)}\n{passage}"),
        (8, "".join(words(rng, 3000))),
        (9, "ab" * 900),
        (10, original.replace(" ", " \t\r\x0b")),
        (-11, original),
        (12, duplicate_text),
        (12, duplicate_text),
        (13, random_text(rng, 5)),
        (13, random_text(rng, 5)),
        (0, "İstanbul ΟΔΟΣ 日本語。Café  it's 2024 🙂 <|endoftext|>x\x00y 　 z  "),
        (2**62, random_text(rng, 3)),
        (None, null_id_text),
        (None, original),
        (None, None),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with null metadata and extra columns with conflicting names."""
    ddl = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return make_df(spark, ddl, rows).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES}
    )


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of column values, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        if isinstance(value, dict):
            return tuple(value.values())
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    rows = df.select(*columns).toArrow().to_pylist()
    return Counter(tuple(map(to_hashable, row.values())) for row in rows)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written in the block, including intermediates."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield plans
