"""NumPy routines that executors run on blocks of binned rows.

This module is pickled by value and imports nothing from this package, so executors need only NumPy
and Arrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each bin code is stored in one byte.
NUM_CODES = 256

# Keeps gradient / Hessian finite when the predicted probability is close to 0 or 1.
MIN_HESSIAN = 1e-9

# Evaluating this many splits on all rows costs no more than traversing one tree level.
SPLITS_PER_LEVEL = 11

XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class Block(NamedTuple):
    """A columnar block of rows. `codes` has shape (features, rows), and `draw` is a hash of the row key.

    In memory, `margin` holds a single value if it is the same for all rows, as at the start of training.
    """

    codes: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    margin: np.ndarray


class Examples(NamedTuple):
    """Rows sampled for one tree, with the bin codes of its features. `weights` holds the two class weights.

    Derivatives are not stored, because reading them at every tree level costs more than recomputing them.
    """

    codes: np.ndarray
    label: np.ndarray
    score: np.ndarray
    weights: np.ndarray

    def derivatives(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient and Hessian at the given indices, rounded to integer weight units."""
        label = self.label.take(indices)
        score = self.score.take(indices)
        weight = self.weights.take(label)
        hessian = np.rint(weight * np.maximum(score * (1 - score), MIN_HESSIAN)).clip(
            min=1
        )
        return np.rint(weight * (label - score)), hessian


class Split(NamedTuple):
    """A split node and its children. `rule` is the highest code that goes left, or a 0/1 lookup table."""

    node: int
    left: int
    right: int
    rule: int | bytes

    def goes_left(self, codes: np.ndarray) -> np.ndarray:
        """Return a byte mask with 1 for codes that go to the left child and 0 otherwise."""
        if isinstance(self.rule, int):
            return (codes <= self.rule).view(np.uint8)
        return np.frombuffer(codes.tobytes().translate(self.rule), np.uint8)


class RoutingTable(NamedTuple):
    """A tree as arrays indexed by node ID: feature index (`line`), child for each bin code, and value.

    In `splits`, children come before their parents.
    """

    depth: int
    line: np.ndarray
    child: np.ndarray
    value: np.ndarray
    splits: Sequence[Split]


STORED_TYPES = Block("u1", "u1", "<u8", "<f8")


def to_bytes(block: Block) -> dict[str, bytes]:
    """Serialize a block to the binary columns of one table row."""
    return {
        name: array.astype(dtype).tobytes()
        for name, array, dtype in zip(Block._fields, block, STORED_TYPES)
    }


def from_bytes(stored: Iterable) -> Block:
    """Deserialize stored blocks and concatenate them into one."""
    blocks = []
    for row in stored:
        block = Block(
            *(
                np.frombuffer(row[name], dtype)
                for name, dtype in zip(Block._fields, STORED_TYPES)
            )
        )
        blocks.append(block._replace(codes=block.codes.reshape(-1, len(block.label))))
    return Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))


def take(block: Block, indices: np.ndarray) -> Block:
    """Select the rows at the given indices."""
    return Block(*(array.take(indices, axis=-1) for array in block))


def predict_tree(tree: RoutingTable, codes: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    is_small = (
        0 < len(tree.splits) <= SPLITS_PER_LEVEL * tree.depth
        and len(tree.value) <= NUM_CODES
    )
    return tree.value.take(
        (_find_leaves_by_splits if is_small else _by_levels)(tree, codes), mode="clip"
    )


def _find_leaves_by_splits(tree: RoutingTable, codes: np.ndarray) -> np.ndarray:
    """Find each row's leaf by evaluating every split on all rows, using only byte arithmetic."""
    leaves = {}
    for split in tree.splits:
        left, right = (
            leaves.pop(child, np.uint8(child)) for child in (split.left, split.right)
        )
        leaves[split.node] = right ^ split.goes_left(codes[tree.line[split.node]]) * (
            left ^ right
        )
    return leaves[0]


def _by_levels(tree: RoutingTable, codes: np.ndarray) -> np.ndarray:
    """Find each row's leaf by traversing the tree one level at a time."""
    num_rows = codes.shape[1]
    flat_codes = codes.ravel()
    offsets = tree.line * num_rows
    row_indices = np.arange(num_rows)
    node_ids = np.zeros(num_rows, dtype=np.intp)
    # Indices are always in range, and clipping is faster than bounds checking.
    for _ in range(tree.depth):
        code_indices = offsets.take(node_ids, mode="clip")
        code_indices += row_indices
        node_ids *= NUM_CODES
        node_ids += flat_codes.take(code_indices, mode="clip")
        node_ids = tree.child.take(node_ids, mode="clip")
    return node_ids


def compute_margins(block: Block, trees: Sequence[RoutingTable]) -> np.ndarray:
    """Return each row's log-odds: the stored margin plus the trees' predictions."""
    return sum(
        (predict_tree(tree, block.codes) for tree in trees),
        np.broadcast_to(block.margin, block.label.shape),
    )


def compute_histograms(
    batches: Iterable[Examples], tree: RoutingTable, shape: tuple[int, int, int]
) -> np.ndarray:
    """Build gradient, Hessian and row count histograms, each of `shape` (nodes, features, bins).

    Each leaf value in `tree` is that leaf's index on the node axis, or -1 to skip the leaf.
    """
    num_nodes, _, num_bins = shape
    histograms = np.zeros((3, *shape), dtype=np.int64)
    for examples in batches:
        node_indices = predict_tree(tree, examples.codes)
        active_rows = np.flatnonzero(node_indices >= 0)
        node_offsets = node_indices.take(active_rows) * num_bins
        row_stats = (*examples.derivatives(active_rows), None)
        for feature_index, codes in enumerate(examples.codes):
            bin_indices = node_offsets + codes.take(active_rows)
            for histogram, stat in zip(histograms, row_stats):
                bin_sums = np.bincount(bin_indices, stat, num_nodes * num_bins)
                histogram[:, feature_index] += bin_sums.astype(np.int64).reshape(
                    num_nodes, num_bins
                )
    return histograms


def xxh64(text: bytes, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of `text` for each seed. Supports inputs of up to 31 bytes."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, XXH64_PRIMES)

    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return (words << bits) | (words >> (64 - bits))

    state = seeds + prime5 + len(text)
    while text:
        size = next(size for size in (8, 4, 1) if size <= len(text))
        word, text = (
            np.array([int.from_bytes(text[:size], "little")], np.uint64),
            text[size:],
        )
        if size == 8:
            state = (
                rotate_left(state ^ rotate_left(word * prime2, 31) * prime1, 27)
                * prime1
                + prime4
            )
        elif size == 4:
            state = rotate_left(state ^ word * prime1, 23) * prime2 + prime3
        else:
            state = rotate_left(state ^ word * prime5, 11) * prime1
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return state ^ state >> 32
