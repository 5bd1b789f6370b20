"""Incremental exact deduplication of a corpus that is ingested in batches.

Duplicates within a batch are grouped by digest. Each earlier batch is an immutable snapshot whose
binary fuse filters prefilter the new batch's distinct digests. Only the filter hits are joined with
the snapshot's partitions, and only their texts are fetched, shuffled and compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmap.llm.frames import (
    ROW_KEY,
    salted_join,
    keep_documents,
    select_keyed_texts,
    screen,
    prefilter_documents,
    settle,
)
from dwellmap.llm.fuse_filter import FuseFilter
from dwellmap.primitives.relational import union_all_by_name
from dwellmap.session import get_shuffle_partitions

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
_ENTRIES_DDL = "digest string, keep_id bigint, text string, shard bigint"
_FILTERS_DDL = "shard bigint, seed int, segment_length int, slots binary"
_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class DedupSnapshot:
    """The distinct texts that one batch added to the corpus, with one fuse filter per digest shard.

    In an unsaved snapshot, ``entries`` has no texts and references rows of ``documents`` instead.
    """

    entries: DataFrame
    filters: DataFrame
    shards: int
    documents: DataFrame | None = None

    def save(self, path: str) -> None:
        """Write the snapshot to a new directory, partitioned by shard, for use by later batches."""
        entries = self._with_texts(self.entries).withColumn(
            "shard", _filter_keys(self.shards)[1]
        )
        sorted_entries = entries.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "digest"
        )
        sorted_entries.write.partitionBy("shard").parquet(f"{path}/entries")
        self.filters.withColumn("shards", F.lit(self.shards)).write.parquet(
            f"{path}/filters"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DedupSnapshot:
        """Load a snapshot written by ``save``."""
        filters = spark.read.parquet(f"{path}/filters")
        num_shards = filters.agg(F.max("shards")).first()[0] or 1
        entries = spark.read.schema(_ENTRIES_DDL).parquet(f"{path}/entries")
        return cls(entries, filters.drop("shards"), num_shards)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct digests down to those that may be in the snapshot.

        Digests are cogrouped with their shard's filter, so nothing is broadcast. When the batch is
        large relative to the snapshot, each filter is replicated across salts to bound the number
        of digests per task.
        """
        num_salts = max(1, math.ceil(digests.count() / (self.shards * _KEYS_PER_TASK)))
        probes = digests.select("digest", *_filter_keys(self.shards)).withColumn(
            "lane", F.expr(f"pmod(hash(digest), {num_salts})")
        )
        filters = self.filters.withColumn(
            "lane", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            filters.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest string")

    def holding(self, digests: DataFrame) -> DataFrame:
        """Look up the entries and texts for ``digests``, shuffling few non-matching entries."""
        entries, (key, shard) = self.entries, _filter_keys(self.shards)
        if self.documents is None:
            shard_ids = [
                row.shard for row in digests.select(shard).distinct().collect()
            ]
            entries = entries.filter(F.col("shard").isin(shard_ids))
        candidates, _ = screen(entries, "xxhash64(digest)", digests.select(key))
        return self._with_texts(candidates.join(digests, "digest"))

    def _with_texts(self, entries: DataFrame) -> DataFrame:
        return (
            entries if self.documents is None else _fetch_texts(entries, self.documents)
        )


class DedupBatch:
    """A batch of new documents, deduplicated internally and against earlier batches' snapshots."""

    def __init__(
        self, docs: DataFrame, snapshots: Sequence[DedupSnapshot] = ()
    ) -> None:
        self._docs = docs
        hashed_docs = _normalize_whitespace(docs).withColumn(
            "digest", F.sha2("text", 256)
        )
        self.members = settle(hashed_docs.drop("text"))
        groups = self.members.groupBy("digest").agg(
            F.expr("min(doc_id) AS keep_id"),
            F.expr("min(row_key) AS example"),
            F.expr("count(*) AS size"),
            F.expr("true AS is_new"),
        )
        self.groups = settle(groups)
        for snapshot in snapshots:
            self.groups = settle(self._checked_against(snapshot))

    def decisions(self) -> DataFrame:
        """Return results as in ``find_exact_duplicates``. Texts found in a snapshot aren't kept."""
        return _build_dedup_results(self.members, self.groups)

    def seal(self) -> DedupSnapshot:
        """Build a snapshot of the texts that are not in any earlier snapshot."""
        new_entries = self.groups.filter("is_new").select(
            "digest", "keep_id", "example"
        )
        spark = new_entries.sparkSession
        num_shards = max(
            get_shuffle_partitions(spark),
            math.ceil(new_entries.count() / _KEYS_PER_TASK),
        )
        keys = new_entries.select(*_filter_keys(num_shards))
        filters = settle(
            keys.groupBy("shard").applyInArrow(_build_filter, _FILTERS_DDL)
        )
        return DedupSnapshot(new_entries, filters, num_shards, self._docs)

    def _checked_against(self, snapshot: DedupSnapshot) -> DataFrame:
        candidate_digests = settle(snapshot.screen(self.groups.filter("is_new")))
        existing_entries = snapshot.holding(candidate_digests)
        confirmed_matches = (
            _fetch_texts(self.groups.join(candidate_digests, "digest"), self._docs)
            .join(
                existing_entries.selectExpr(
                    "digest", "keep_id AS held_id", "text AS held_text"
                ),
                "digest",
            )
            # An equality predicate would make the texts join keys and trigger another shuffle.
            .filter("text BETWEEN held_text AND held_text")
            .selectExpr("digest", "held_id", "true AS is_held")
        )
        return self.groups.join(confirmed_matches, "digest", "left").selectExpr(
            "digest",
            "IF(is_held, held_id, keep_id) AS keep_id",
            "example",
            "size",
            "is_new AND is_held IS NULL AS is_new",
        )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space. The corpus is processed in ``batches`` batches of ascending ids, so the lowest id in each
    duplicate group is kept.

    Null and empty texts are equal, and texts of any length are compared in full. Null ids sort
    last. All rows in a group that share the kept id are marked as kept; ``drop_exact_duplicates``
    retains only one of them. Other columns are ignored, and empty input gives empty output.
    """
    snapshots: list[DedupSnapshot] = []
    processed_batches: list[DedupBatch] = []
    for batch_docs in _split_by_id_range(docs, batches):
        if processed_batches:
            snapshots.append(processed_batches[-1].seal())
        processed_batches.append(DedupBatch(batch_docs, snapshots))
    groups = union_all_by_name(batch.groups for batch in processed_batches).groupBy(
        "digest", "keep_id"
    )
    totals = groups.agg(F.expr("sum(size) AS size"), F.expr("true AS is_new"))
    return _build_dedup_results(
        union_all_by_name(batch.members for batch in processed_batches), settle(totals)
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return exactly one full row of ``docs`` per group found by ``find_exact_duplicates``."""
    results = settle(find_exact_duplicates(docs, batches))
    kept_rows = results.filter("kept")
    canonical_keys = kept_rows.groupBy("text_sha256", "doc_id").agg(
        F.expr("min(row_key) AS row_key")
    )
    candidate_docs, unique_docs = prefilter_documents(
        docs, results.filter("group_size > 1")
    )
    return unique_docs.union(keep_documents(candidate_docs, canonical_keys, once=True))


def _normalize_whitespace(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn(
        "text", F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )


def _fetch_texts(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each group's ``digest`` and ``keep_id`` with the ``text`` of its ``example`` row."""
    lookup_keys = settle(groups.selectExpr("digest", "keep_id", "example AS row_key"))
    texts = _normalize_whitespace(prefilter_documents(docs, lookup_keys)[0])
    # Partial aggregation emits one text per digest per task, so heavy duplication adds little shuffle.
    distinct_texts = texts.groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.expr("min(text) AS text")
    )
    return lookup_keys.drop("row_key").join(distinct_texts.hint("merge"), "digest")


def _split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split rows into ``doc_id`` ranges of roughly equal size, with null ids in the last one."""
    doc_id = F.col("doc_id")
    quantiles = F.array(*(F.lit(i / batches) for i in range(1, batches + 1)))
    upper_bounds = docs.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or []
    predicates = [F.lit(False), *(doc_id <= bound for bound in upper_bounds[:-1])]
    splits = [
        docs.filter(current & ~previous) for previous, current in pairwise(predicates)
    ]
    return [*splits, docs.filter(~predicates[-1] | doc_id.isNull())]


def _build_dedup_results(members: DataFrame, groups: DataFrame) -> DataFrame:
    return salted_join(members, groups, ["digest"]).selectExpr(
        *ROW_KEY,
        "keep_id",
        "size AS group_size",
        "is_new AND doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
    )


def _filter_keys(num_shards: int) -> list[Column]:
    return [
        F.expr("xxhash64(digest) AS key"),
        F.expr(f"pmod(xxhash64(digest), {num_shards}) AS shard"),
    ]


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy().view(np.uint64))
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment_length": pa.array([fuse_filter.segment_length], pa.int32()),
            "slots": [fuse_filter.slots.tobytes()],
        }
    )


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    keys = probes["key"].to_numpy().view(np.uint64)
    hit_mask = np.zeros(len(keys), bool)
    for filter_row in filters.to_pylist():
        slots = np.frombuffer(filter_row["slots"], np.uint8)
        hit_mask |= FuseFilter(
            filter_row["seed"], filter_row["segment_length"], slots
        ).may_contain(keys)
    return probes.select(["digest"]).filter(hit_mask)
