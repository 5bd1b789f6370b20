import math
import random
import re
from collections import Counter, defaultdict

import pytest

from dwellmap.llm.line_dedup import WILDCARD, drop_template_lines, find_template_lines
from tests.llm.support import (
    documents,
    random_text,
    recorded_plans,
    count_values,
    words,
)


def brute_force_line_dedup(rows) -> Counter:
    line_fields, support = {}, Counter()
    for row in {(doc_id, text or "") for doc_id, text in rows}:
        for line_no, line in enumerate(row[1].split("\n")):
            if raw_tokens := re.findall("[^ \t\r]+", line):
                masked = [
                    WILDCARD if re.search("[0-9@]|://", token) else token
                    for token in raw_tokens
                ]
                group_key = len(raw_tokens), *masked[:2]
                tokens = raw_tokens if set(masked) == {WILDCARD} else masked
                line_fields[row, line_no] = [
                    (group_key, pos, token) for pos, token in enumerate(tokens)
                ]
                support.update(line_fields[row, line_no])

    normalized_texts = {
        text or "": re.sub("[ \t\r\n]", "", text or "") for _, text in rows
    }
    templates = {}
    texts_by_template = defaultdict(set)
    for (row, line_no), fields in line_fields.items():
        base_support = sorted(map(support.get, fields))[
            -math.ceil(7 * len(fields) / 10)
        ]
        tokens = (
            field[2] if 2 * support[field] > base_support else WILDCARD
            for field in fields
        )
        templates[row, line_no] = fields[0][0], *tokens
        texts_by_template[templates[row, line_no]].add(normalized_texts[row[1]])

    results = Counter()
    for doc_id, text in rows:
        lines = (text := text or "").split("\n")
        doc_freqs = (
            len(texts_by_template[templates.get(((doc_id, text), n))])
            for n in range(len(lines))
        )
        kept_lines = [line for line, doc_freq in zip(lines, doc_freqs) if doc_freq < 5]
        results[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return results


@pytest.fixture(scope="module")
def pages():
    """Synthetic pages containing prose, bylines, like counts and numeric lines."""
    rng = random.Random(4)
    return [
        (
            500 + n,
            f"Posted by {''.join(words(rng, 3))} in the news section\n{random_text(rng, 6)}\n\n"
            f"{n} {n * n} {n + 7}\n\t{7 * n} people liked this\r",
        )
        for n in range(7)
    ] + [(600, "Only here\n" * 9)]


def test_edge_cases_match_brute_force(spark, rows, pages):
    result_df = drop_template_lines(documents(spark, rows + pages))
    assert count_values(
        result_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == brute_force_line_dedup(rows + pages)


def test_duplicate_documents_are_not_treated_as_templates(spark):
    text = random_text(random.Random(5), 12)
    result_df = drop_template_lines(
        documents(spark, [(n, text + " " * n) for n in range(9)])
    )
    assert count_values(result_df, "n_dropped") == {(0,): 9}


def test_masks_variable_fields_without_python_udfs(spark, pages):
    docs = documents(spark, pages)
    with recorded_plans() as plans:
        drop_template_lines(docs).write.format("noop").mode("append").save()
    assert len(plans) > 5 and not any(
        re.search("Python|Arrow|Pandas", plan) for plan in plans
    )
    assert count_values(find_template_lines(docs), "template") == {
        ("Posted by <*> in the news section",): 7,
        ("<*> people liked this",): 7,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert drop_template_lines(no_docs).isEmpty()
