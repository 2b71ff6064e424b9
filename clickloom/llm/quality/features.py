"""Extract hashed text features for words, word shapes and repetition."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickloom.llm.common.batches import mix64, count_by_key
from clickloom.llm.common.words import Words

# Map letters and digits to their character class. Other ASCII bytes map to themselves.
_CHAR_CLASSES = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        ord(chr(byte).translate(_CHAR_CLASSES)) if byte < 128 else ord("a")
        for byte in range(256)
    ]
)
_MAX_SHAPE_LENGTH = 12
# Added to the word count to down-weight the features of very short texts.
_SMOOTHING_WORDS = 10
_SHAPE, _ENDINGS, _REPEAT, _LENGTH = (family << 32 for family in range(1, 5))


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row `i` holds the entries in `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector. Every row must be non-empty."""
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.columns,
            np.repeat(vector, np.diff(self.offsets)) * self.values,
            num_columns,
        )


def extract_hashed_features(
    texts: pa.Array, bits: int
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse row of `2**bits` features and a word count for each text.

    Each word contributes to four features: the word itself, its shape, the last character classes of it
    and the previous word, and the distance to its previous occurrence. Each value is the square root of
    the feature's smoothed relative frequency. One additional feature encodes the text length.
    """
    words = Words(texts, fold_case=False)
    hashes = words.hashes()
    text_indices = words.owners()
    word_bytes = np.frombuffer(words.letters, np.uint8)
    first = words.offsets[:-1]
    last = words.offsets[1:] - 1
    first_class, mid_class, last_class = (
        _CHAR_CLASS_BY_BYTE[word_bytes[pos]]
        for pos in (first, (first + last) // 2, last)
    )
    prev_last_class = np.roll(last_class, 1)
    prev_last_class[words.bounds[:-1][words.counts > 0]] = 0

    shapes = (
        np.minimum(words.lengths, _MAX_SHAPE_LENGTH) << 24
        | first_class << 16
        | mid_class << 8
        | last_class
    )
    families = [
        (text_indices, hashes),
        (text_indices, mix64(_SHAPE | shapes)),
        (text_indices, mix64(_ENDINGS | prev_last_class << 8 | last_class)),
        (
            text_indices,
            mix64(_REPEAT | _log2_bucket(_repeat_distances(hashes, text_indices))),
        ),
        (np.arange(len(words.counts)), mix64(_LENGTH | _log2_bucket(words.counts))),
    ]
    column_mask = (1 << bits) - 1
    packed_keys = [
        rows << bits | feature_hashes.view(np.int64) & column_mask
        for rows, feature_hashes in families
    ]
    keys, counts = count_by_key(np.concatenate(packed_keys))
    values = np.sqrt(counts / (words.counts[keys >> bits] + _SMOOTHING_WORDS)).astype(
        np.float32
    )
    offsets = np.searchsorted(keys, np.arange(len(words.counts) + 1) << bits)
    return (
        SparseRows(offsets, (keys & column_mask).astype(np.int32), values),
        words.counts,
    )


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.int64)


def _repeat_distances(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(hashes.view(np.int64) >> 32 << 32 | np.arange(len(hashes)))
    word_hashes = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    rows = text_indices[positions]
    repeats = np.flatnonzero(
        (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    )
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[repeats + 1]] = positions[repeats + 1] - positions[repeats]
    return distances
