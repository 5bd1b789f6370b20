"""Boilerplate line removal using log-parser-style template mining.

The parse tree follows He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree"
(2017): a line is routed to a leaf by its token count and then by its leading tokens. Within a leaf,
aggregate counts replace the paper's online updates, so the templates don't depend on row order.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.frames import (
    ROW_KEY,
    salted_join,
    join_on_row_key,
    select_keyed_texts,
    settle,
)

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for extracting line templates and classifying them as boilerplate.

    Tokens that match ``variable_pattern`` are masked up front. A line's leaf is determined by its
    token count and its first ``leading_tokens`` tokens. A token's support is the number of lines in
    the leaf that have it at the same position. The top ``constant_share`` of a line's tokens by
    support are constant, as is any token with more than half the minimum support among those; the
    rest are variable. A template is recurring if it appears in at least ``min_documents`` distinct
    texts.
    """

    leading_tokens: int = 2
    constant_share: float = 0.7
    min_documents: int = 5
    variable_pattern: str = "[0-9@]|://"


def drop_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove lines matching recurring templates; return ``text``, ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds, and tokens on spaces, tabs and carriage returns. Blank lines are
    preserved.

    A null or empty text is one blank line, and long texts and lines are not truncated. Texts that
    differ only in whitespace count once, so duplicate texts and rows don't turn each other into
    boilerplate, and ids may be null or non-unique. Other columns are ignored, and empty input gives
    empty output.
    """
    line_numbers = F.expr("collect_set(number) AS numbers")
    dropped_lines = settle(
        find_template_lines(docs, config).groupBy(*ROW_KEY).agg(line_numbers)
    )
    annotated_docs = join_on_row_key(select_keyed_texts(docs), dropped_lines).select(
        *ROW_KEY,
        _split_lines().alias("lines"),
        F.expr("coalesce(numbers, array()) AS numbers"),
    )
    kept_indices = "array_except(sequence(0, size(lines) - 1), numbers)"
    return annotated_docs.selectExpr(
        *ROW_KEY,
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(size(numbers) AS BIGINT) AS n_dropped",
        f"array_join(transform({kept_indices}, number -> lines[number]), char(10)) AS text",
    )


def find_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the row key, zero-based line ``number`` and ``template`` of each boilerplate line."""
    lines = settle(
        _mask_lines(_find_candidate_lines(select_keyed_texts(docs), config), config)
    )
    shapes = settle(
        lines.groupBy("leaf", "shape", "tokens").agg(F.expr("count(*) AS size"))
    )
    templates = settle(
        _extract_templates(shapes, config).withColumn("kind", F.xxhash64("template"))
    )
    occurrences = salted_join(
        lines.select("leaf", "shape", "content"), templates, ["leaf", "shape"]
    )
    doc_counts = (
        occurrences.select("leaf", "kind", "content")
        .distinct()
        .groupBy("leaf", "kind")
        .count()
    )
    recurring = doc_counts.filter(f"count >= {config.min_documents}")
    boilerplate = settle(
        templates.join(recurring.hint("rebalance"), ["leaf", "kind"], "left_semi")
    )
    matched_lines = salted_join(
        lines.drop("tokens", "content"), boilerplate, ["leaf", "shape"]
    )
    return matched_lines.select(*ROW_KEY, "number", "template")


def _find_candidate_lines(texts: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return lines whose leaf is large enough for a template to recur.

    Each line includes ``content``, a whitespace-insensitive hash of its document's text. Most prose
    lines are the only line in their leaf, so they are shuffled only as a hash.
    """
    exploded = texts.select(
        *ROW_KEY, F.posexplode(_split_lines()).alias("number", "line")
    )
    tokenized = exploded.select(
        *ROW_KEY, "number", _tokenize(F.col("line")).alias("tokens")
    )
    prefix = _mask_tokens(F.slice("tokens", 1, config.leading_tokens), config)
    leaf = F.when(F.size("tokens") > 0, F.xxhash64(F.size("tokens"), prefix))
    leaves = settle(tokenized.select(*ROW_KEY, "number", leaf.alias("leaf"))).dropna(
        subset="leaf"
    )
    leaf_sizes = leaves.groupBy("leaf").agg(F.expr("count(*) AS size"))
    candidates = salted_join(
        leaves, settle(leaf_sizes.filter(f"size >= {config.min_documents}")), ["leaf"]
    )

    candidates_by_doc = candidates.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(struct(number, leaf)) AS wanted")
    )
    candidate_lines = _let(
        _split_lines(),
        lambda lines: F.transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["number"]])
        ),
    )
    compact_text = F.col("text")
    for whitespace in " \t\r\n":
        compact_text = F.replace(compact_text, F.lit(whitespace))
    candidate_docs = join_on_row_key(texts, candidates_by_doc, "inner").withColumn(
        "content", F.xxhash64(compact_text)
    )
    return candidate_docs.select(
        *ROW_KEY, "content", F.inline(candidate_lines)
    ).distinct()


def _mask_lines(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Tokenize lines into ``tokens`` with variables masked, and hash the result as ``shape``."""
    raw_tokens = F.col("plain")
    masked_tokens = F.col("masked")
    # A line containing only variables, such as a row of numbers, is left unmasked.
    has_constant = F.size(F.array_remove(masked_tokens, WILDCARD)) > 0
    return (
        lines.withColumn("plain", _tokenize(F.col("line")))
        .withColumn("masked", _mask_tokens(raw_tokens, config))
        .withColumn("tokens", F.when(has_constant, masked_tokens).otherwise(raw_tokens))
        .withColumn("shape", F.xxhash64("tokens"))
        .select(*ROW_KEY, "content", "number", "leaf", "shape", "tokens")
    )


def _extract_templates(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Derive the ``template`` for each distinct masked line (shape) in each leaf."""
    tokens = shapes.select(
        "leaf", "shape", "size", F.posexplode("tokens").alias("place", "token")
    )
    fields = tokens.selectExpr(
        "leaf",
        "shape",
        "size AS lines",
        "place",
        "xxhash64(leaf, place, token) AS field",
    )
    field_supports = fields.groupBy("field").agg(
        F.expr("sum(lines) AS support"), F.expr("count(*) AS size")
    )
    # In prose, most fields occur in only one shape, so their support is that shape's line count.
    shape_supports = (
        salted_join(
            fields, settle(field_supports.filter("size > 1")), ["field"], "left"
        )
        .withColumn("support", F.coalesce("support", "lines"))
        .groupBy("leaf", "shape")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, support))).support AS supports"
            )
        )
    )
    num_constants = (
        f"greatest(int(ceil({config.constant_share}BD * size(supports))), 1)"
    )
    template = _let(
        F.expr(f"element_at(sort_array(supports, false), {num_constants})"),
        lambda min_support: F.zip_with(
            "tokens",
            "supports",
            lambda token, support: F.when(2 * support > min_support, token).otherwise(
                WILDCARD
            ),
        ),
    )
    return shapes.join(shape_supports, ["leaf", "shape"]).select(
        "leaf", "shape", "size", F.array_join(template, " ").alias("template")
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for every element in a lambda."""
    return F.transform(F.array(value), func)[0]


def _split_lines() -> Column:
    return F.split("text", "\n")


def _tokenize(line: Column) -> Column:
    for whitespace in "\t\r":
        line = F.replace(line, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _mask_tokens(tokens: Column, config: TemplateConfig) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(config.variable_pattern), WILDCARD).otherwise(
            token
        ),
    )
