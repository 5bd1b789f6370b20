"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmap.primitives.relational import join_null_safe
from dwellmap.primitives.scratch import materialize
from dwellmap.session import get_shuffle_partitions

ROW_KEY = ("doc_id", "row_key")
ROW_KEY_DDL = "doc_id bigint, row_key bigint"

_DOC_ID_SQL = "CAST(doc_id AS BIGINT)"
_TEXT_SQL = "coalesce(CAST(text AS STRING), '')"
_ROW_HASH_SQL = f"xxhash64({_DOC_ID_SQL}, {_TEXT_SQL})"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_SALT = 256
_MAX_SALTED_GROUPS = 10_000
_SCREEN_WORD_BITS, _SCREEN_PROBES = 21, 4


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``row_key`` and ``text``, replacing null texts with empty strings."""
    return docs.selectExpr(
        f"{_DOC_ID_SQL} AS doc_id",
        f"{_ROW_HASH_SQL} AS row_key",
        f"{_TEXT_SQL} AS text",
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_keyed_texts``, but replace invalid UTF-8 bytes with U+FFFD."""
    return select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def join_on_row_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two per-row results on ``ROW_KEY`` with a null-safe sort-merge join.

    Both sides grow with the corpus, so neither is broadcast and the plan is the same at any scale.
    """
    return join_null_safe(left, right.hint("merge"), ROW_KEY, how)


def screen(
    df: DataFrame, key_expr: str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_keys`` and the rest.

    ``key_expr`` is a SQL expression for a row's hash key, and ``lookup_keys`` has one column. Only
    a Bloom filter of at most two million words is broadcast. Beyond about twenty million keys the
    false positive rate keeps rising, but there are never false negatives.
    """

    def build_bloom_exprs(column: str) -> list[str]:
        bit_masks = (
            f"shiftleft(1L, int({column} >> {6 * n} & 63))"
            for n in range(_SCREEN_PROBES)
        )
        return [
            f"{column} >> {64 - _SCREEN_WORD_BITS} AS word",
            f"{' | '.join(bit_masks)} AS bits",
        ]

    key_bits = lookup_keys.toDF("key").selectExpr(*build_bloom_exprs("key"))
    bloom_filter = F.broadcast(
        key_bits.groupBy("word").agg(F.expr("bit_or(bits) AS set_bits"))
    )
    keyed = df.selectExpr("struct(*) AS whole", f"{key_expr} AS key").selectExpr(
        "whole", *build_bloom_exprs("key")
    )
    probed = keyed.join(bloom_filter, "word", "left")
    may_match = F.expr("(set_bits & bits) <=> bits")
    return probed.filter(may_match).select("whole.*"), probed.filter(~may_match).select(
        "whole.*"
    )


def prefilter_documents(
    docs: DataFrame, row_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into those that may match ``row_keys`` and those that definitely do not."""
    return screen(docs, _ROW_HASH_SQL, row_keys.select("row_key"))


def keep_documents(
    docs: DataFrame, row_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` that match ``row_keys``, preserving all columns.

    If ``once`` is true, rows with the same id and text are deduplicated.
    """
    return _join_documents(docs, row_keys, "left_semi", once)


def drop_documents(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Remove the rows of ``docs`` that match ``row_keys``, shuffling few non-matching rows."""
    row_keys = settle(row_keys.select(*ROW_KEY))
    candidate_docs, unmatched_docs = prefilter_documents(docs, row_keys)
    return unmatched_docs.union(_join_documents(candidate_docs, row_keys, "left_anti"))


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage.

    Also enables shuffle cleanup for the session, so from then on each query's shuffle files are
    released as soon as it finishes.
    """
    df.sparkSession.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    return materialize(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch and do not release
    that memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def salted_join(
    df: DataFrame, groups: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with per-group data, salting skewed keys.

    The ``size`` column of ``groups`` is each group's row count. The largest groups are salted, with
    at most one salt per shuffle partition. Only their keys are broadcast, up to 10,000 of them, so
    every large group with more than 1/10,000 of the rows is salted.
    """
    keys = list(keys)
    max_salts = get_shuffle_partitions(df.sparkSession)
    large_groups = groups.filter(f"size > {_ROWS_PER_SALT}").orderBy(
        F.desc("size"), *keys
    )
    skewed_keys = F.broadcast(
        large_groups.limit(_MAX_SALTED_GROUPS)
        .selectExpr(
            *keys, f"least(size DIV {_ROWS_PER_SALT} + 1, {max_salts}) AS _lanes"
        )
        .distinct()
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    salted_df = (
        df.join(skewed_keys, keys, "left").withColumn("_lane", row_salt).drop("_lanes")
    )
    replicated_groups = (
        groups.join(skewed_keys, keys, "left")
        .withColumn("_lane", all_salts)
        .drop("_lanes")
    )
    return salted_df.join(replicated_groups, [*keys, "_lane"], how).drop("_lane")


def aggregate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, true if any of its labels is 1. Ignore nulls."""
    boolean_labels = labels.select(
        F.expr(f"{_DOC_ID_SQL} AS doc_id"), (F.col(label_col) == 1).alias("label")
    )
    return (
        boolean_labels.dropna().groupBy("doc_id").agg(F.expr("bool_or(label) AS label"))
    )


def sample_labelled_texts(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Hash-sample up to ``limit`` ids from ``aggregate_labels`` output and join their texts."""
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    # Downsample first so that the single task computing the top-k doesn't receive every label.
    candidates = labels.filter(sample_key < (2 * limit + 100) / max(labels.count(), 1))
    return texts.join(
        F.broadcast(candidates.orderBy(sample_key, "doc_id").limit(limit)), "doc_id"
    )


def _join_documents(
    docs: DataFrame, row_keys: DataFrame, how: str, once: bool = False
) -> DataFrame:
    join_keys = ["id_or_zero", "row_key"]
    keyed_docs = docs.selectExpr(
        "struct(*) AS document",
        f"coalesce({_DOC_ID_SQL}, 0) AS id_or_zero",
        f"{_ROW_HASH_SQL} AS row_key",
    )
    if once:
        keyed_docs = keyed_docs.dropDuplicates(join_keys)
    lookup_keys = row_keys.selectExpr("coalesce(doc_id, 0) AS id_or_zero", "row_key")
    return keyed_docs.join(lookup_keys.hint("merge"), join_keys, how).select(
        "document.*"
    )
