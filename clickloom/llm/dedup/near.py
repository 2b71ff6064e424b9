"""Near-duplicate detection: LSH banding of min-max signatures, verified against full shingle sets.

Documents with identical shingle sets collapse into one node. Nodes that share a bucket are candidates,
but the pairs within a bucket are never materialized:

1. Compare every node with the pivot (minimum node) of each of its buckets. This connects most of a
   near-duplicate cluster, whatever its size, in linear time.
2. If a bucket still spans multiple components, compare the nodes outside its largest component with
   all the others. Every candidate pair is then either connected or ruled out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.documents import (
    DOCUMENT_TYPE,
    doc_id,
    document,
    deduplicate_kept_documents,
    text_or_empty,
)
from clickloom.llm.common.joins import BloomFilter, join_skewed_groups
from clickloom.llm.dedup.components import connected_components
from clickloom.llm.dedup.links import verify_candidate_edges
from clickloom.llm.dedup.signatures import MinMaxHash
from clickloom.runtime.scratch import ScratchFolder, materialize

_SKETCH_SCHEMA = (
    f"document {DOCUMENT_TYPE}, n_shingles long, set_key binary, buckets array<long>"
)


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the `document` key for every row.

    Documents are connected if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and exactly one row with that id is `kept`.

    Null, empty and blank texts never match. Repeated rows are duplicates of each other. A null id
    represents a component only if it has no non-null id. Empty input gives empty output.
    """
    with ScratchFolder(docs.sparkSession, "near-copies") as scratch:
        sketches = docs.select(document(), text_or_empty()).mapInArrow(
            hasher.sketch, _SKETCH_SCHEMA
        )
        rows = scratch.keep(sketches.withColumn("row", F.monotonically_increasing_id()))
        nodes = scratch.keep(_deduplicate_shingle_sets(rows))
        representatives = _select_representatives(
            nodes, _find_components(docs, nodes, hasher, scratch), scratch
        )
        is_unique = F.col("keeper").isNull()
        representative = F.when(is_unique, F.col("document")).otherwise(
            F.col("keeper.document")
        )
        return materialize(
            join_skewed_groups(rows, representatives, "set_key", "left").select(
                "document.doc_id",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                (is_unique | (F.col("row") == F.col("keeper.row"))).alias("kept"),
                "document",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return one row per component found by `find_near_duplicates`, with all columns unchanged."""
    return deduplicate_kept_documents(docs, find_near_duplicates(docs, hasher))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, identified by the row id of its first-ranked row."""
    sort_key = F.struct(
        F.col("document.doc_id").isNull().alias("rank"), "document", "row"
    )
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.col("first.row"))
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, hasher: MinMaxHash, scratch: ScratchFolder
) -> DataFrame:
    """Return (node, component) for nodes with at least one verified edge."""
    buckets = _find_shared_buckets(nodes, scratch)
    texts = _get_node_texts(
        docs,
        nodes.join(buckets.select("node").distinct(), "node", "left_semi"),
        scratch,
    )
    pivot_candidates = buckets.select(
        F.col("pivot").alias("group"),
        "node",
        "n_shingles",
        F.col("node").alias("component"),
        (F.col("node") == F.col("pivot")).alias("is_probe"),
    )
    components = connected_components(
        verify_candidate_edges(pivot_candidates, texts, hasher, scratch), scratch
    )
    new_edges = verify_candidate_edges(
        _find_unresolved_candidates(buckets, components, scratch),
        texts,
        hasher,
        scratch,
    )
    if new_edges.isEmpty():
        return components
    return connected_components(
        components.toDF("node", "other").union(new_edges), scratch
    )


def _find_shared_buckets(nodes: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return (bucket, node, n_shingles, members, pivot) for buckets with more than one node."""
    node_buckets = nodes.select(
        F.explode("buckets").alias("bucket"), "node", "n_shingles"
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("pivot")
    )
    buckets = scratch.keep(buckets.filter(F.col("members") > 1))
    return scratch.keep(
        join_skewed_groups(
            BloomFilter(buckets, "bucket").possible(node_buckets), buckets, "bucket"
        )
    )


def _get_node_texts(
    docs: DataFrame, nodes: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return (node, text) for the given nodes, prefiltering to avoid shuffling other documents' text."""
    node_keys = scratch.keep(
        nodes.select("node", "first.document", "first.document.doc_id")
    )
    candidates = BloomFilter(node_keys, "doc_id").possible(
        docs.select(doc_id(), document(), text_or_empty())
    )
    return scratch.keep(
        candidates.dropDuplicates(["document"])
        .join(node_keys, "document")
        .select("node", "text")
    )


def _find_unresolved_candidates(
    shared_buckets: DataFrame, components: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return candidates from buckets whose non-pivot nodes still span multiple components.

    Buckets with the same largest component form one group, so a large cluster is compared with its
    neighbouring nodes once rather than once per band.
    """
    non_pivots = shared_buckets.filter(
        (F.col("members") > 2) & (F.col("node") != F.col("pivot"))
    )
    non_pivots = scratch.keep(
        non_pivots.join(components, "node", "left").select(
            "bucket",
            "node",
            "n_shingles",
            F.coalesce("component", "node").alias("component"),
        )
    )
    bucket_stats = (
        non_pivots.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            F.count("*").alias("components"),
            F.max_by("component", F.struct("count", "component")).alias("group"),
        )
    )
    mixed = scratch.keep(bucket_stats.filter(F.col("components") > 1))
    is_probe = (F.col("component") != F.col("group")).alias("is_probe")
    return join_skewed_groups(non_pivots, mixed, "bucket").select(
        "group", "node", "n_shingles", "component", is_probe
    )


def _select_representatives(
    nodes: DataFrame, components: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return (set_key, members, keeper) for shingle sets with multiple rows or at least one edge."""
    duplicates = scratch.keep(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "set_key",
            "copies",
            "first",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = duplicates.groupBy("component").agg(
        F.count("*").alias("members"), F.min("first").alias("keeper")
    )
    with_representative = join_skewed_groups(
        duplicates, scratch.keep(clusters), "component"
    )
    return scratch.keep(
        with_representative.select(
            "set_key", F.col("copies").alias("members"), "keeper"
        )
    )
