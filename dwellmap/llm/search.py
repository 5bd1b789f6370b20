"""Exact BM25 search over a corpus, using a length-stratified inverted index.

Each partition is indexed locally in *shards* of a few megabytes, so no text is shuffled and posting
lists stay short even for common terms. A search reads only the postings of its query terms. Each
shard then processes one block of queries at a time (see ``strata``), and the top hits are merged.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellmap.llm.arrays import (
    TextBuffer,
    build_keyed_batch,
    build_list_array,
    flatten_struct_lists,
    iter_text_chunks,
)
from dwellmap.llm.frames import ROW_KEY_DDL, select_keyed_texts, settle
from dwellmap.llm.strata import (
    QueryTerms,
    Bm25,
    Postings,
    ShardSearcher,
    build_stratified_postings,
    term_byte_mask,
    compute_term_frequencies,
)
from dwellmap.sources.files import FileSystemClient

_ENTRIES_DDL = """shard bigint, term binary, n_docs int, docs array<int>, frequencies array<int>,
    doc_ids array<bigint>, normalisers array<bigint>"""
_SHARD_BYTES = 1 << 23
_QUERIES_PER_BLOCK, _TERMS_PER_BLOCK = 256, 10_000
_MERGE_PARTITIONS = 32


@dataclass(frozen=True)
class SearchIndex:
    """A sharded inverted index. ``n_documents`` counts the documents with at least one term.

    For each shard, ``entries`` has one row per term with its posting list. An extra row with a null
    term holds the shard's document list: the id and length normaliser of each document, sorted by
    id. Postings are indices into that list.
    """

    entries: DataFrame
    n_documents: int
    model: Bm25 = Bm25()

    @classmethod
    def build(
        cls, docs: DataFrame, model: Bm25 = Bm25(), shard_bytes: int = _SHARD_BYTES
    ) -> SearchIndex:
        """Index every term of every row. ``shard_bytes`` does not affect search results.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null
        and empty texts have no terms. Long texts and terms are not truncated. Each row is a separate
        document, even if it is a duplicate or its id is null or not unique. Other columns are
        ignored.
        """
        texts = select_keyed_texts(docs).drop("row_key")
        partial_counts = texts.mapInArrow(
            _count_terms, "documents bigint, terms bigint"
        )
        n_documents, n_terms = (
            total or 0 for total in partial_counts.groupBy().sum().first()
        )

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard = TaskContext.get().partitionId() << 32
            for shard, (chunk, _) in enumerate(
                iter_text_chunks(batches, shard_bytes), first_shard
            ):
                yield _build_shard_entries(
                    shard, chunk.sort_by("doc_id"), model, n_documents, n_terms
                )

        return cls(
            settle(texts.mapInArrow(index_partition, _ENTRIES_DDL)), n_documents, model
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder."""
        self.entries.write.parquet(f"{folder}/entries")
        metadata = json.dumps(
            {"n_documents": self.n_documents, "model": asdict(self.model)}
        )
        FileSystemClient(self.entries.sparkSession, folder).create_text(
            "index.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SearchIndex:
        """Load an index written by ``save``."""
        metadata = json.loads(FileSystemClient(spark, folder).read_text("index.json"))
        entries = spark.read.parquet(f"{folder}/entries")
        return cls(entries, metadata["n_documents"], Bm25(**metadata["model"]))

    def search(self, items: DataFrame, limit: int = 20) -> DataFrame:
        """Return the top ``limit`` documents for the ``text`` of each ``item_id``, ranked from 1.

        ``score`` is the sum of IDF weight times impact over the item's terms, including repeats. A
        term in ``n`` of ``N`` documents has weight floor(1000 ln((2N + 2) / (2n + 1))).

        Only positive scores are returned, so null or empty items and an empty corpus produce no
        hits. Ties are broken by ``doc_id``, nulls last. Long items are not truncated. Duplicate
        items are searched once; different texts with the same or a null id are ranked separately.
        Other columns are ignored.
        """
        if limit < 1:
            raise ValueError("at least one document must be asked for")
        queries = settle(
            select_keyed_texts(items.selectExpr("item_id AS doc_id", "text")).distinct()
        )
        query_terms = settle(
            queries.mapInArrow(
                _extract_query_terms, f"{ROW_KEY_DDL}, term binary, uses bigint"
            )
        )
        blocks_needed = max(
            queries.count() / _QUERIES_PER_BLOCK,
            query_terms.count() / _TERMS_PER_BLOCK,
            1,
        )
        model = self.model

        def search_shard(entries: pa.Table) -> pa.Table:
            return _search_shard(entries, model, limit)

        grouped_entries = self._entries_for(
            query_terms, math.ceil(blocks_needed)
        ).groupBy("shard", "block")
        hits = grouped_entries.applyInArrow(
            search_shard, "row_key bigint, doc_id bigint, score bigint"
        )
        salted_hits = hits.withColumn(
            "lane", F.expr(f"pmod(hash(doc_id), {_MERGE_PARTITIONS})")
        )
        ranked = _top_k_hits(
            _top_k_hits(salted_hits, limit, "row_key", "lane"), limit, "row_key"
        )
        item_hits = ranked.join(
            queries.selectExpr("row_key", "doc_id AS item_id"), "row_key"
        )
        return item_hits.select("item_id", "rank", "doc_id", "score")

    def _entries_for(self, uses: DataFrame, n_blocks: int) -> DataFrame:
        """Return the entries each query ``block`` needs, with each term's queries in ``ask``."""
        idf_sql = (
            f"floor(1000D * ln({2 * self.n_documents + 2}D / (2D * sum(n_docs) + 1D)))"
        )
        idf_weights = (
            self.entries.join(uses, "term", "left_semi")
            .groupBy("term")
            .agg(F.expr(f"{idf_sql} AS weight"))
        )
        queries_by_term = settle(
            uses.join(idf_weights, "term")
            .groupBy("term", F.expr(f"int(pmod(row_key, {n_blocks})) AS block"))
            .agg(
                F.expr("collect_list(struct(row_key, uses * weight AS weight)) AS ask")
            )
        )
        all_blocks = F.expr(f"explode(sequence(0, {n_blocks - 1}))")
        doc_lists = self.entries.filter("term IS NULL").withColumn("block", all_blocks)
        return self.entries.join(queries_by_term, "term").unionByName(
            doc_lists, allowMissingColumns=True
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_chunks(batches):
        starts, _ = texts.runs(term_byte_mask(texts))
        doc_lengths = np.diff(np.searchsorted(starts, texts.bounds))
        yield pa.record_batch(
            {"documents": [np.count_nonzero(doc_lengths)], "terms": [len(starts)]}
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        vocabulary, terms, rows, counts = compute_term_frequencies(texts)
        yield build_keyed_batch(chunk, rows, term=vocabulary.take(terms), uses=counts)


def _build_shard_entries(
    shard: int, chunk: pa.RecordBatch, model: Bm25, n_documents: int, n_terms: int
) -> pa.RecordBatch:
    vocabulary, terms, docs, frequencies = compute_term_frequencies(
        TextBuffer.of(chunk["text"])
    )
    doc_lengths = np.bincount(docs, frequencies, len(chunk)).astype(np.int64)
    normalisers = model.normalisers(doc_lengths, n_documents, n_terms)
    postings = build_stratified_postings(terms, docs, frequencies, normalisers)
    posting_offsets = np.append(postings.bounds, len(docs))
    doc_list_offsets = np.append(np.zeros(len(vocabulary) + 1, np.int64), len(chunk))
    return pa.record_batch(
        {
            "shard": np.full(len(vocabulary) + 1, shard),
            "term": pa.concat_arrays([vocabulary, pa.nulls(1, pa.binary())]),
            "n_docs": np.diff(posting_offsets).astype(np.int32),
            "docs": build_list_array(posting_offsets, postings.docs),
            "frequencies": build_list_array(posting_offsets, postings.frequencies),
            "doc_ids": build_list_array(doc_list_offsets, chunk["doc_id"]),
            "normalisers": build_list_array(doc_list_offsets, normalisers),
        }
    )


def _search_shard(entries: pa.Table, model: Bm25, limit: int) -> pa.Table:
    """Return one shard's top hits. Its document list row is treated as a term with no queries."""
    docs, frequencies, normalisers = (
        pc.list_flatten(entries[name]).to_numpy()
        for name in ("docs", "frequencies", "normalisers")
    )
    postings = Postings(
        np.append(0, np.cumsum(entries["n_docs"].to_numpy())), docs, frequencies
    )
    terms, row_keys, weights = flatten_struct_lists(entries["ask"].combine_chunks())
    row_keys, queries = np.unique(row_keys, return_inverse=True)
    hits = ShardSearcher(postings, normalisers, model).best(
        QueryTerms(queries, terms, weights), limit
    )
    doc_ids = pc.list_flatten(entries["doc_ids"]).take(hits.docs)
    return pa.table(
        {"row_key": row_keys[hits.queries], "doc_id": doc_ids, "score": hits.scores}
    )


def _top_k_hits(hits: DataFrame, limit: int, *within: str) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        f"rank <= {limit}"
    )
