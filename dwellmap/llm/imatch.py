"""I-Match document fingerprinting, using only built-in Spark functions.

Very common and very rare terms do little to identify a text. I-Match (Chowdhury et al.,
"Collection Statistics for Fast Duplicate Document Detection", 2002) keeps the mid-IDF terms, the
*lexicon*, and hashes a text's sorted distinct lexicon terms. One changed term changes that hash, so
Kołcz et al. ("Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization", 2004) add hashes over random subsets of the lexicon. This implementation uses
several subset sizes so that, for a text of any length, some subsets contain few enough of its terms
to be unaffected by a large edit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmap.llm.frames import ROW_KEY, salted_join, settle, select_utf8_texts

# Matches a run of letters and digits, or one character of a script written without spaces.
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\u3040-\u9fff]]++|[\u3040-\u9fff]"
_SEPARATOR = "-"
_MOST_BROADCAST_TERMS = 4_000_000


@dataclass(frozen=True)
class LexiconConfig:
    """Settings for selecting lexicon terms and sampling random subsets of them.

    A term is kept if its IDF, ln(documents / documents with the term), is between ``min_idf`` and
    ``max_idf`` inclusive. The lexicon is randomly partitioned into ``parts`` subsets at each of
    ``levels`` levels, and each level samples 1 / ``thinning`` of the previous level's terms.
    """

    min_idf: float = 3.5
    max_idf: float = 8.0
    parts: int = 12
    levels: int = 5
    thinning: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.min_idf > self.max_idf
            or min(self.parts, self.levels, self.thinning) < 1
        ):
            raise ValueError(
                "the band must not be empty, and all counts must be positive"
            )


@dataclass(frozen=True)
class Lexicon:
    """The selected terms, each stored as a hash (``term``) and a document frequency (``size``).

    Fingerprints are comparable only if they come from the same lexicon.
    """

    terms: DataFrame
    rules: LexiconConfig = LexiconConfig()

    @classmethod
    def of_corpus(
        cls, docs: DataFrame, rules: LexiconConfig = LexiconConfig()
    ) -> Lexicon:
        """Build a lexicon from ``docs``. Null, empty and duplicate rows all count as documents."""
        doc_terms = select_utf8_texts(docs).select(
            F.explode(_distinct_terms()).alias("word")
        )
        doc_freqs = doc_terms.groupBy(F.xxhash64("word").alias("term")).agg(
            F.expr("count(*) AS size")
        )
        idf = F.log(F.lit(docs.count()) / F.col("size"))
        return cls(
            settle(doc_freqs.filter(idf.between(rules.min_idf, rules.max_idf))), rules
        )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``fingerprint`` and its number of lexicon terms, ``n_terms``.

        A fingerprint is a delimited list of hex hashes: one over the full lexicon, then one per
        subset, left empty if the text has no terms in that subset. Terms are lowercased runs of
        letters and digits.

        A text with no lexicon terms, such as a null or empty one, falls back to a hash of the full
        text, so it matches only exact duplicates. Long texts are not truncated. The fingerprint
        depends only on the text, so ids may be null or non-unique, and each duplicate row gets its
        own output row. Other columns are ignored, and empty input gives empty output.
        """
        group_keys = [*ROW_KEY, "whole"]
        doc_terms = (
            select_utf8_texts(docs)
            .withColumn("whole", F.xxhash64("text"))
            .select(
                *group_keys,
                F.posexplode_outer(_distinct_terms()).alias("place", "word"),
            )
            .selectExpr(
                *group_keys,
                "coalesce(place, 0) = 0 AS opens_row",
                "xxhash64(word) AS term",
            )
        )
        code_expr = f"IF(size IS NULL, NULL, hash(term, {self.rules.seed}))"
        term_sets = (
            self._with_sizes(doc_terms)
            .filter("size IS NOT NULL OR opens_row")
            .selectExpr(*group_keys, "opens_row", f"{code_expr} AS code")
            .groupBy(*group_keys)
            .agg(
                F.expr("sort_array(collect_set(code)) AS codes"),
                F.expr("count_if(opens_row) AS copies"),
            )
        )
        fingerprints = term_sets.selectExpr(
            *ROW_KEY,
            "bigint(size(codes)) AS n_terms",
            f"{self._hashes()} AS fingerprint",
            "copies",
        )
        return fingerprints.withColumn(
            "copies", F.expr("explode(sequence(1, copies))")
        ).drop("copies")

    def _with_sizes(self, doc_terms: DataFrame) -> DataFrame:
        """Left-join each term's document frequency from the lexicon.

        The lexicon has at most exp(max_idf) times as many terms as an average text, so it is
        usually small enough to broadcast.
        """
        if self.terms.count() <= _MOST_BROADCAST_TERMS:
            return doc_terms.join(F.broadcast(self.terms), "term", "left")
        return salted_join(doc_terms, self.terms, ["term"], "left")

    def _hashes(self) -> str:
        """Build the SQL expression for the fingerprint.

        The high bits of a term's hash code select its levels, and the code modulo ``parts`` selects
        its subset.
        """
        rules = self.rules
        thresholds = (
            2**32 // rules.thinning**level - 2**31 - 1 for level in range(rules.levels)
        )
        level_hashes = f"""transform(array({", ".join(map(str, thresholds))}),
            top -> nullif(hash(filter(part, code -> code <= top)), hash(array())))"""
        parts = f"""transform(sequence(0, {rules.parts - 1}),
            n -> filter(codes, code -> pmod(code, {rules.parts}) = n))"""
        subset_hashes = f"""transform(flatten(transform({parts}, part -> {level_hashes})),
            value -> coalesce(hex(value & 4294967295), ''))"""
        full_hash = "hex(IF(size(codes) = 0, whole, xxhash64(codes)))"
        return f"lower(concat_ws('{_SEPARATOR}', {full_hash}, {subset_hashes}))"


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes, ignoring positions empty in both fingerprints."""
    matches = F.array_compact(
        F.zip_with(
            F.split(left, _SEPARATOR),
            F.split(right, _SEPARATOR),
            lambda a, b: F.when((a != "") | (b != ""), a == b),
        )
    )
    return F.size(F.array_remove(matches, False)) / F.size(matches)


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )
