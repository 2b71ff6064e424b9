"""Verify near-duplicate candidates against their full shingle sets, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import to_list_array, slice_text_batches
from clickloom.llm.common.joins import join_skewed_groups
from clickloom.llm.dedup.signatures import MinMaxHash, ShingleSets
from clickloom.runtime.scratch import ScratchFolder

# Approximate limits on the number of shingles and texts per block.
BLOCK_SHINGLES = 400_000
BLOCK_TEXTS = 1000
# In groups with more probe blocks than this, texts that cannot match are pruned first.
LARGE_GROUP_BLOCKS = 4


def verify_candidate_edges(
    candidates: DataFrame, texts: DataFrame, hasher: MinMaxHash, scratch: ScratchFolder
) -> DataFrame:
    """Return (node, other) edges connecting each probe to all its near duplicates within its group.

    `candidates` has the columns group, node, n_shingles, component and is_probe. A pair is skipped if
    neither member is a probe or the two are already connected. Each tile therefore emits fewer edges
    than it has texts, rather than every matching pair.

    Large groups are split into blocks. A tile pairs a block of probes with one other block.
    """
    candidates = scratch.keep(candidates.distinct())
    group_sizes = scratch.keep(_block_counts(candidates))
    if (group_sizes.agg(F.max("probe_blocks")).first()[0] or 0) > LARGE_GROUP_BLOCKS:
        candidates = scratch.keep(
            _prune_dissimilar_candidates(
                candidates, group_sizes, texts, hasher, scratch
            )
        )
        group_sizes = scratch.keep(_block_counts(candidates))

    is_probe = F.col("is_probe")
    node_hash = F.xxhash64("node")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), probe_blocks + F.when(is_probe, other_blocks).otherwise(0) - 1
    )
    tiles = (
        join_skewed_groups(candidates, group_sizes, "group")
        .join(texts, "node")
        .select(
            "group",
            "component",
            "text",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .filter(F.col("block") != F.col("partner"))
        .groupBy("group", F.least("block", "partner"), F.greatest("block", "partner"))
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(tile["text"].combine_chunks(), hasher.shingle_words)
        probe_mask = tile["block"].to_numpy() < tile["partner"].to_numpy()
        edges = list(
            find_spanning_edges(
                shingle_sets, tile["component"].to_numpy(), probe_mask, hasher.threshold
            )
        )
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": src, "other": dst})

    return scratch.keep(tiles.applyInArrow(find_tile_edges, "node long, other long"))


def _block_counts(candidates: DataFrame) -> DataFrame:
    """Count the members, probe blocks and non-probe blocks of each group that has a probe."""
    weight = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_TEXTS))
    is_probe = F.col("is_probe")
    counts = candidates.groupBy("group").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(F.when(is_probe, weight))).alias("probe_blocks"),
        F.greatest(F.ceil(F.sum(F.when(~is_probe, weight))), F.lit(1)).alias(
            "other_blocks"
        ),
    )
    return counts.filter(F.isnotnull("probe_blocks"))


def _prune_dissimilar_candidates(
    candidates: DataFrame,
    group_sizes: DataFrame,
    texts: DataFrame,
    hasher: MinMaxHash,
    scratch: ScratchFolder,
) -> DataFrame:
    """Drop members of large groups that have too many unique shingles to reach the Jaccard threshold.

    Texts that share only boilerplate can fill a bucket without being near duplicates. A shingle found in
    only one text across the large groups adds to every union with that text but to no intersection. This
    gives an upper bound on similarity that rules out such texts in linear time.
    """

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets(batch["text"], hasher.shingle_words)
            hashes = to_list_array(
                shingle_sets.bounds, shingle_sets.values.view(np.int64)
            )
            yield pa.record_batch({"node": batch["node"], "set": hashes})

    is_large = (F.col("probe_blocks") > LARGE_GROUP_BLOCKS).alias("is_crowded")
    members = scratch.keep(
        join_skewed_groups(candidates, group_sizes, "group").select(
            *candidates.columns, is_large
        )
    )
    unique_counts = (
        texts.join(
            members.filter("is_crowded").select("node").distinct(), "node", "left_semi"
        )
        .mapInArrow(compute_shingles, "node long, set array<long>")
        .select("node", F.explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .count()
    )
    num_unique = F.zeroifnull(F.when(F.col("is_crowded"), F.col("count")))
    members = scratch.keep(
        members.join(unique_counts, "node", "left").withColumn("own", num_unique)
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("members"), F.min("own").alias("fewest_own")
    )
    max_jaccard = (F.col("n_shingles") - F.col("own")) / (
        F.col("n_shingles") + F.col("fewest_own")
    )
    eligible = join_skewed_groups(members, scratch.keep(groups), "group").filter(
        max_jaccard >= hasher.threshold - 1e-9
    )
    return eligible.select(candidates.columns)


def find_spanning_edges(
    shingle_sets: ShingleSets,
    components: np.ndarray,
    is_probe: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield edges between the components of probes and their matches, skipping those already connected."""
    numer, denom = Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    components = components.copy()
    sizes = shingle_sets.sizes
    bitmaps = _build_parity_bitmaps(shingle_sets)
    unprobed = np.ones(len(shingle_sets), bool)
    for probe in np.flatnonzero(is_probe):
        unprobed[probe] = False
        candidates = np.flatnonzero(unprobed & (components != components[probe]))
        hamming_dist = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            hamming_dist * (denom + numer)
            <= (sizes[candidates] + sizes[probe]) * (denom - numer)
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(
                np.intersect1d(
                    shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                )
            )
            if overlap * denom >= (sizes[probe] + sizes[candidate] - overlap) * numer:
                yield components[candidate], components[probe]
                components[components == components[candidate]] = components[probe]
                candidates = candidates[components[candidates] != components[probe]]


def _build_parity_bitmaps(shingle_sets: ShingleSets) -> np.ndarray:
    """Build a parity bitmap for each set, in which every shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference, so the bitmaps filter out most dissimilar pairs with no false negatives.
    """
    width = 1 + len(shingle_sets.values) // (8 * len(shingle_sets))
    word_indices = (shingle_sets.values >> np.uint64(6)).view(np.int64) % width
    masks = np.uint64(1) << (shingle_sets.values & np.uint64(63))
    bitmaps = np.zeros(len(shingle_sets) * width, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(np.arange(len(shingle_sets)) * width, shingle_sets.sizes)
        + word_indices,
        masks,
    )
    return bitmaps.reshape(len(shingle_sets), width)
