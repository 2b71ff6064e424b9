"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets share the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased samples per
permutation. They are drawn without replacement, which also lowers the variance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from clickloom.llm.common.batches import (
    to_list_array,
    mix64,
    sizes_to_offsets,
    spread,
    slice_text_batches,
)
from clickloom.llm.common.words import Words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets:
    """Sorted, deduplicated 64-bit hashes of the `width`-word shingles in each text.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words produces a single shingle containing all of them. A text with no words produces none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts)
        # Zero-pad each text so that shingles never cross a text boundary.
        padded_offsets = sizes_to_offsets(words.counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[spread(padded_offsets[:-1], words.counts)] = words.hashes()
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            window_hashes *= _ODD_MULTIPLIER
            window_hashes += padded[shift : shift + len(window_hashes)]

        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = mix64(window_hashes[spread(padded_offsets[:-1], counts)])
        offsets = sizes_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = np.ones(len(shingles), bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first_occurrence)

        self.values = shingles[distinct_indices]
        self.bounds = np.searchsorted(distinct_indices, offsets)
        self.sizes = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]


@dataclass(frozen=True)
class MinMaxHash:
    """Near-duplicate criteria and locality-sensitive hashing (LSH) for candidate generation.

    Two texts are a candidate pair if all `band_size` values match in at least one band. The defaults
    compute 240 values from 120 permutations. Their false negative rate is about 5e-6 for a pair
    exactly at the threshold, and 6e-9 at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )
        if self.bands % 2:
            raise ValueError(
                "bands must be even: half of them hold minima and half maxima"
            )

    def miss_probability(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets with this similarity share no band."""
        return (1 - similarity**self.band_size) ** self.bands

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one signature row per non-empty set: its minima under all permutations, then its maxima."""
        num_permutations = self.bands * self.band_size // 2
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            mix64(np.arange(1, num_permutations + 1) + (self.seed << 32)).astype(
                np.uint32
            )
            | 1
        )
        hashes = shingle_sets.values.astype(np.uint32)
        starts = shingle_sets.bounds[:-1][shingle_sets.sizes > 0]
        min_max = np.empty((2, num_permutations, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            min_max[0, i] = np.minimum.reduceat(permuted, starts)
            min_max[1, i] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(2 * num_permutations, len(starts)).T

    def buckets(self, shingle_sets: ShingleSets) -> pa.ListArray:
        """Return each set's LSH bucket keys, one per band. An empty set gets an empty list."""
        bands = self.signatures(shingle_sets).reshape(-1, self.bands, self.band_size)
        keys = mix64(np.arange(1, self.bands + 1))
        for i in range(self.band_size):
            keys = mix64(keys + bands[:, :, i])
        return to_list_array(
            sizes_to_offsets((shingle_sets.sizes > 0) * self.bands),
            keys.ravel().view(np.int64),
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map batches of (document, text) to (document, n_shingles, set_key, buckets)."""
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets(batch["text"], self.shingle_words)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": shingle_sets.sizes,
                    "set_key": [
                        xxhash.xxh3_128_digest(shingle_sets[i])
                        for i in range(len(shingle_sets))
                    ],
                    "buckets": self.buckets(shingle_sets),
                }
            )
