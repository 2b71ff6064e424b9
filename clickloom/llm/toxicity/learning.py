"""Learn insult words and stems from documents labelled toxic or clean.

A toxic document contains a few insults among many benign words. Terms that are much more likely in toxic
documents become candidates. Each toxic document then distributes one unit of attribution across its
candidates in proportion to their strengths, and each term's strength is re-estimated from its total
attribution relative to its clean document frequency. Iterating downweights terms that merely co-occur
with insults.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import (
    to_list_array,
    mix64,
    lookup_indices,
    count_by_key,
    slice_text_batches,
)
from clickloom.llm.dedup.signatures import ShingleSets
from clickloom.llm.toxicity.lexicon import (
    STEM_LENGTHS,
    STEM_MARK,
    expand_word_forms,
    split_tokens,
)

MAX_CANDIDATES = 4000
MIN_TOXIC_DOCUMENTS = 2
MIN_STRENGTH = 0.1
# Smoothing pseudocount: treat every term as if it also appeared in this many clean documents.
SHRINKAGE = 0.5
_NUM_ITERATIONS = 20
_COUNT_BATCH_BYTES = 4 << 20


def deduplicate_by_min_shingle(sample_df: DataFrame) -> DataFrame:
    """Return one (label, text) row per label and minimum shingle hash, so duplicates are counted once."""

    @F.arrow_udf("long")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            shingle_sets = ShingleSets(batch["text"], 8)
            min_hashes.extend(
                int(shingle_sets[i][:1].sum()) >> 1 for i in range(len(shingle_sets))
            )
        return pa.array(min_hashes, pa.int64())

    duplicate_groups = sample_df.withColumn("family", min_shingle_hash("text")).groupBy(
        "label", "family"
    )
    return duplicate_groups.agg(F.min_by("text", "draw").alias("text")).drop("family")


def learn_insults(examples_df: DataFrame) -> dict[str, float]:
    """Learn insult terms and their strengths (0 to 1) from a size-bounded (label, text) DataFrame."""
    counts_df = examples_df.mapInArrow(
        _count_terms_by_label, "term string, toxic long, clean long"
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = (
        counts_df.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic >= MIN_TOXIC_DOCUMENTS) & (2 * toxic > clean))
        .orderBy(F.desc(toxic * toxic / (toxic + clean + 1)), "term")
        .limit(MAX_CANDIDATES)
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    smoothed_clean_counts = candidates["clean"].to_numpy() + SHRINKAGE
    doc_indices, term_ids, counts = _collect_mentions(
        examples_df.filter(F.col("label") == 1), terms
    )

    strengths = _most_specific_mask(
        terms.to_pylist(), doc_indices, term_ids, counts
    ).astype(float)
    for _ in range(_NUM_ITERATIONS):
        weights = counts * strengths[term_ids]
        attribution = np.bincount(
            term_ids,
            weights / (np.bincount(doc_indices, weights)[doc_indices] + SHRINKAGE),
            len(terms),
        )
        strengths = attribution / (attribution + smoothed_clean_counts)
    term_strengths = zip(terms.to_pylist(), strengths.round(6).tolist())
    return {
        term: strength for term, strength in term_strengths if strength >= MIN_STRENGTH
    }


def _most_specific_mask(
    terms: list[str], doc_indices: np.ndarray, term_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for stems with the same occurrences as a matching word or longer stem."""
    fingerprints = np.zeros(len(terms), np.uint64)
    np.add.at(fingerprints, term_ids, mix64(doc_indices << 32 | counts))
    by_specificity = sorted(
        enumerate(terms),
        key=lambda entry: (entry[1].endswith(STEM_MARK), -len(entry[1])),
    )
    selected = {}
    for term_id, term in by_specificity:
        selected.setdefault((term[: min(STEM_LENGTHS)], fingerprints[term_id]), term_id)
    return np.isin(np.arange(len(terms)), list(selected.values()))


def _count_terms_per_text(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms and parallel (text index, term id, count) arrays, sorted by text index."""
    tokens, vocabulary, token_ids = split_tokens(texts)
    encoded = pa.concat_arrays(expand_word_forms(vocabulary)).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(-1, max(1, len(vocabulary)))[:, token_ids]
    )
    keys, counts = count_by_key((tokens.owners() << 32 | term_ids)[term_ids >= 0])
    return encoded.dictionary, keys >> 32, keys & 0xFFFFFFFF, counts


def _count_terms_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _COUNT_BATCH_BYTES):
        terms, text_indices, term_ids, _ = _count_terms_per_text(batch["text"])
        is_toxic = batch["label"].to_numpy()[text_indices] == 1
        toxic, clean = (
            np.bincount(term_ids[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})


def _collect_mentions(
    examples_df: DataFrame, candidates: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect parallel (document index, candidate index, occurrence count) arrays to the driver."""

    def find_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            terms, text_indices, term_ids, counts = _count_terms_per_text(batch["text"])
            candidate_ids = lookup_indices(terms, candidates)[term_ids]
            offsets = np.searchsorted(
                text_indices[candidate_ids >= 0], np.arange(len(batch) + 1)
            )
            yield pa.record_batch(
                {
                    "held": to_list_array(offsets, candidate_ids[candidate_ids >= 0]),
                    "times": to_list_array(offsets, counts[candidate_ids >= 0]),
                }
            )

    mentions = examples_df.mapInArrow(
        find_mentions, "held array<int>, times array<long>"
    ).toArrow()
    candidate_ids = mentions["held"].combine_chunks()
    counts = mentions["times"].combine_chunks()
    return (
        candidate_ids.value_parent_indices().to_numpy(),
        candidate_ids.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
