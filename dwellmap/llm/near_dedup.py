"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

Texts with the same words are collapsed into one node. Nodes that share an LSH band are candidate
pairs, which are filtered by signature and then verified on their full shingle sets. To avoid
generating all pairs in a bucket, each member is compared only with the bucket's *hub*, which
connects a near-duplicate cluster of any size in linear work. While many buckets still span several
components, further rounds with different hubs merge more of them. The remaining edges between
components are then found exactly, by prefix filtering (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellmap.llm.arrays import iter_text_chunks
from dwellmap.llm.frames import (
    ROW_KEY,
    salted_join,
    select_keyed_texts,
    prefilter_documents,
    settle,
)
from dwellmap.llm.minhash import (
    MinHashConfig,
    estimate_jaccard,
    hash_shingles,
    shingle_set,
    compute_sketches,
)
from dwellmap.primitives.graph import contract_to_stars

_SHINGLES_DDL = "node bigint, component bigint, n bigint, shingle bigint"
_POSTINGS_PER_PARTITION = 1_000
# Another hub round is only worthwhile if the unresolved pairs per bucket member exceed the first
# value and the previous round reduced them to less than the second, as a fraction.
_STRANGERS_PER_MEMBER, _STRANGERS_LEFT = 2, 0.75


def find_near_duplicates(
    docs: DataFrame, rules: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two rows are connected if the Jaccard similarity of their shingle sets reaches the threshold.
    Each connected component is identified by its lowest id, and the row with that id is kept.

    Null and empty texts have no shingles and match nothing. Long texts are not truncated. A row
    with a null id matches nothing and is kept. Edges connect ids, so rows with the same id may
    share edges, and duplicate rows get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    sketches = settle(compute_sketches(select_keyed_texts(docs), rules))
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = settle(
        sketches.filter(is_eligible)
        .groupBy("content")
        .agg(
            F.expr("min(struct(doc_id AS node, row_key, bands, signature)) AS lowest"),
            _group_size(),
        )
        .select("content", "size", "lowest.*")
    )
    components = _find_components(docs, nodes, rules)

    content_components = nodes.join(components, "node", "left").selectExpr(
        "content", "size", "coalesce(component, node) AS component"
    )
    rows = sketches.select(*ROW_KEY, "n_shingles", "content")
    clustered = salted_join(
        rows.filter(is_eligible), settle(content_components), ["content"]
    )
    singletons = rows.filter(~is_eligible).withColumn("component", F.col("doc_id"))
    return clustered.unionByName(singletons, allowMissingColumns=True).selectExpr(
        *ROW_KEY,
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, rules: MinHashConfig
) -> DataFrame:
    """Map each ``node`` to its ``component``, omitting the lowest node of each component."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = settle(bands.groupBy("band").agg(_group_size()).filter("size > 1"))
    members = settle(salted_join(bands, buckets, ["band"]))
    # The node with the most bucket collisions is the most likely to be the original.
    collision_counts = members.groupBy("node").agg(F.expr("sum(size) AS company"))
    candidate_nodes = nodes.select("node", "row_key", "signature").join(
        collision_counts, "node"
    )
    texts = select_keyed_texts(prefilter_documents(docs, candidate_nodes)[0])
    distinct_texts = texts.withColumnRenamed("doc_id", "node").dropDuplicates(
        ["node", "row_key"]
    )
    profiles = settle(distinct_texts.join(candidate_nodes, ["node", "row_key"]))

    scored_members = members.join(
        profiles.selectExpr("node", "company AS merit"), "node"
    )
    components = _merged(
        _confirmed(_build_star_edges(members, scored_members), profiles, rules)
    )
    prev_unresolved = math.inf
    for seed in count():
        mixed_members = _filter_mixed_buckets(members, components)
        n_members, n_unresolved = mixed_members.selectExpr(
            "count(*)", "coalesce(sum(outsiders), 0)"
        ).first()
        if (
            not _STRANGERS_PER_MEMBER * n_members
            < n_unresolved
            < _STRANGERS_LEFT * prev_unresolved
        ):
            break
        randomly_scored = mixed_members.withColumn(
            "merit", F.xxhash64("band", "node", F.lit(seed))
        )
        edges = _build_star_edges(mixed_members, randomly_scored, "component").filter(
            "component != hub.component"
        )
        components = _merged(_confirmed(edges, profiles, rules), components)
        prev_unresolved = n_unresolved

    unresolved_nodes = profiles.join(
        mixed_members.select("node", "component").distinct(), "node"
    )
    return _merged(
        _confirmed(_find_prefix_candidates(unresolved_nodes, rules), profiles, rules),
        components,
    )


def _build_star_edges(
    members: DataFrame, scored_members: DataFrame, *extra_columns: str
) -> DataFrame:
    """Pair each member (``source``) with the highest-``merit`` node in its bucket (``target``)."""
    hub = F.max(F.struct("merit", "node", *extra_columns)).alias("hub")
    hubs = settle(scored_members.groupBy("band").agg(hub, F.expr("max(size) AS size")))
    edges = salted_join(
        members.selectExpr("node AS source", "band", *extra_columns), hubs, ["band"]
    )
    return edges.withColumn("target", F.col("hub.node"))


def _merged(edges: DataFrame, components: DataFrame | None = None) -> DataFrame:
    if components is not None:
        if edges.isEmpty():
            return components
        edges = edges.union(components)
    return contract_to_stars(edges).toDF("node", "component")


def _confirmed(
    candidates: DataFrame, profiles: DataFrame, rules: MinHashConfig
) -> DataFrame:
    """Return the candidate pairs that pass the signature filter and the exact Jaccard check."""

    def join_endpoint_column(pairs: DataFrame, column: str) -> DataFrame:
        # Targets are hubs, so join them last, when Spark sees the row sizes and can split the skew.
        for endpoint in ("source", "target"):
            lookup = profiles.selectExpr(
                f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
            )
            pairs = pairs.join(lookup, endpoint)
        return pairs

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(4)(
            partial(shingle_set, shingle_words=rules.shingle_words)
        )

        def is_near_duplicate(source: pa.Scalar, target: pa.Scalar) -> bool:
            left = get_shingles(source.as_py())
            right = get_shingles(target.as_py())
            overlap = len(left & right)
            return 100 * overlap >= rules.percent * (len(left) + len(right) - overlap)

        for batch in batches:
            text_columns = (
                batch[name].cast(pa.large_binary())
                for name in ("source_text", "target_text")
            )
            is_match = pa.array(map(is_near_duplicate, *text_columns), pa.bool_())
            yield batch.select(["source", "target"]).filter(is_match)

    pairs = settle(
        candidates.filter("source != target").select("source", "target").distinct()
    )
    if pairs.isEmpty():
        return pairs
    estimate = estimate_jaccard("source_signature", "target_signature", rules)
    likely_pairs = join_endpoint_column(pairs, "signature").filter(
        estimate >= rules.lowest_estimate
    )
    text_pairs = join_endpoint_column(likely_pairs.select("source", "target"), "text")
    return settle(text_pairs.mapInArrow(verify_pairs, "source bigint, target bigint"))


def _filter_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still have uncompared pairs from different components.

    Each member gets its ``component`` and ``outsiders``, the number of bucket members outside the
    bucket's largest component.
    """
    assigned_members = settle(
        members.filter("size > 2")
        .join(components, "node", "left")
        .selectExpr("band", "node", "coalesce(component, node) AS component")
    )
    component_counts = assigned_members.groupBy("band", "component").count()
    buckets = component_counts.groupBy("band").agg(
        F.expr("sum(count) AS size"),
        F.expr("double(sum(count) - max(count)) AS outsiders"),
    )
    return settle(
        salted_join(assigned_members, settle(buckets.filter("outsiders > 0")), ["band"])
    )


def _build_prefixes(nodes: DataFrame, rules: MinHashConfig) -> DataFrame:
    """Return each node's prefix shingles for prefix filtering.

    A prefix holds the shingles that could be the rarest one shared with a near duplicate in another
    component. Only shingles that occur in at least two components qualify, and each node ranks
    these by descending frequency. A pair's overlap is at most the rank (``number``) of its rarest
    shared shingle, so that rank must be high. Nodes that only share a passage have empty prefixes.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            shingle_sets = hash_shingles(texts, rules.shingle_words)
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            rows = np.repeat(np.arange(len(shingle_sets)), sizes)
            id_columns = {
                name: chunk[name].take(rows) for name in ("node", "component")
            }
            hashes = np.concatenate(shingle_sets).view(np.int64)
            yield pa.record_batch(id_columns | {"n": sizes[rows], "shingle": hashes})

    node_texts = nodes.select("node", "component", "text")
    shingles = settle(node_texts.mapInArrow(explode_shingles, _SHINGLES_DDL))
    shared_shingles = settle(
        shingles.groupBy("shingle")
        .agg(_has_multiple_components(), _group_size())
        .filter("is_mixed")
    )
    by_frequency = Window.partitionBy("node", "n").orderBy(F.desc("size"), "shingle")
    return (
        salted_join(shingles, shared_shingles, ["shingle"])
        .withColumn("number", F.row_number().over(by_frequency).cast("bigint"))
        .filter(f"100 * number >= {rules.percent} * n")
        .drop("size", "is_mixed")
    )


def _find_prefix_candidates(nodes: DataFrame, rules: MinHashConfig) -> DataFrame:
    """Return cross-component candidate pairs for these nodes, with no false negatives."""

    def min_overlap_condition(overlap: str, n: str, other_n: str) -> str:
        return (
            f"{100 + rules.percent} * {overlap} >= {rules.percent} * ({n} + {other_n})"
        )

    prefixes = settle(_build_prefixes(nodes, rules))
    per_component = prefixes.groupBy("shingle", "component").agg(
        F.expr("min(n) AS n"), _group_size()
    )
    shingle_stats = per_component.groupBy("shingle").agg(
        _has_multiple_components(),
        F.expr("sum(size) AS size"),
        F.expr("min(n) AS least_n"),
        F.expr("max(struct(size, component)).component AS largest"),
    )
    postings = settle(
        salted_join(prefixes, settle(shingle_stats.filter("is_mixed")), ["shingle"])
        .filter(min_overlap_condition("number", "n", "least_n"))
        .withColumn("lanes", F.expr(f"size DIV {_POSTINGS_PER_PARTITION} + 1"))
    )
    # A shingle's largest component is never joined with itself, and is salted across many tasks.
    replicated_postings = postings.filter("component != largest").selectExpr(
        "shingle", "explode(sequence(0L, lanes - 1)) AS lane", "struct(*) AS one"
    )
    salted_postings = postings.selectExpr(
        "shingle", "pmod(xxhash64(node), lanes) AS lane", "struct(*) AS other"
    )
    return (
        replicated_postings.join(salted_postings, ["shingle", "lane"])
        .filter("other.component = other.largest OR one.component < other.component")
        .filter(
            min_overlap_condition("least(one.number, other.number)", "one.n", "other.n")
        )
        .selectExpr("one.node AS source", "other.node AS target")
    )


def _group_size() -> Column:
    return F.expr("count(*) AS size")


def _has_multiple_components() -> Column:
    return F.expr("min(component) < max(component) AS is_mixed")
