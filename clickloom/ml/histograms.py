"""Histogram-based tree growth for large datasets, with one pass per tree level.

Tasks aggregate the loss derivatives by node, feature and bin. Only these histograms, whose size is independent
of the row count, are merged and searched for splits. They hold integers, so summation order does not affect
the result, and a node's histogram is exactly its parent's minus its sibling's.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from clickloom.ml.block_math import Examples, compute_histograms
from clickloom.ml.blocks import (
    BLOCKS_PER_BATCH,
    ROWS_PER_BLOCK,
    BlockTable,
    tree_to_arrays,
)
from clickloom.ml.predictors import Predictors
from clickloom.ml.settings import BoostingSettings
from clickloom.ml.trees import MAX_LEAF_FRACTION, Node, leaf_value
from clickloom.ml.weights import ClassCounts

GRADIENT, CURVATURE, ROWS = range(3)

# Above this many tasks, histograms are partially merged on the executors first.
TASKS_PER_MERGE = 32

# A gain below this fraction of the node's own G^2/H is treated as rounding error.
MIN_RELATIVE_GAIN = 1e-12


class CandidateLeaf(NamedTuple):
    """A leaf that may be split, with its histograms by feature and bin. Node n has children 2n and 2n+1."""

    node: Node
    number: int
    sums: np.ndarray


def grow_from_histograms(
    blocks: BlockTable,
    counts: ClassCounts,
    predictors: Predictors,
    settings: BoostingSettings,
    round_index: int,
) -> Node:
    """Grow a round's tree using the same rules as `grow_tree`. `counts` holds the training class counts."""
    weights = settings.weights(counts)
    # Use the finest quantization unit that keeps batch sums exact as doubles and the overall sums in a bigint.
    bits = min(
        53 - (ROWS_PER_BLOCK * BLOCKS_PER_BATCH).bit_length(),
        63 - sum(counts).bit_length(),
    )
    unit = max(weights) / 2**bits
    salt = f"{settings.seed}/{round_index}"
    examples = blocks.examples(
        predictors.names, weights, unit, settings.row_share, salt
    )
    try:
        examples.persist(StorageLevel.MEMORY_AND_DISK)
        root = _TreeGrower(examples, unit, predictors, settings, round_index).grow()
    finally:
        examples.unpersist()
    _prune_to_max_leaves(root, settings.max_leaves or 2**settings.max_depth)
    return root


class _TreeGrower:
    """Grows one tree from cached examples whose derivatives are quantized to multiples of `unit`."""

    def __init__(
        self,
        examples: RDD[Examples],
        unit: float,
        predictors: Predictors,
        settings: BoostingSettings,
        round_index: int,
    ):
        self._examples = examples
        self._unit = unit
        self._predictors = predictors
        self._settings = settings
        self._index = round_index
        self._root = Node(0.0)
        (self._all_sums,) = self._sums_of([self._root])
        totals = self._all_sums[:, 0].sum(axis=-1)
        self._root.value = self._value(totals) if totals[ROWS] else 0.0
        self._least_curvature = min(
            settings.min_leaf_weight / unit, MAX_LEAF_FRACTION * totals[CURVATURE]
        )

    def grow(self) -> Node:
        """Grow the tree level by level, aggregating each smaller child and deriving its sibling by subtraction."""
        leaves = [CandidateLeaf(self._root, 1, self._all_sums)]
        for depth in range(1, self._settings.max_depth + 1):
            parents = [
                (leaf, smaller_side)
                for leaf in leaves
                if (smaller_side := self._split(leaf)) is not None
            ]
            if not parents or depth == self._settings.max_depth:
                break
            smaller_hists = self._sums_of(
                [leaf.node.children[smaller_side] for leaf, smaller_side in parents]
            )
            leaves = [
                CandidateLeaf(
                    child,
                    2 * leaf.number + side,
                    hist if side == smaller_side else leaf.sums - hist,
                )
                for (leaf, smaller_side), hist in zip(parents, smaller_hists)
                for side, child in enumerate(leaf.node.children)
            ]
        return self._root

    def _sums_of(self, leaves: Sequence[Node]) -> np.ndarray:
        """Compute each leaf's gradient, Hessian and row count histograms in one pass over the examples."""
        leaf_indices = {id(leaf): i for i, leaf in enumerate(leaves)}
        feature_indices = {name: i for i, name in enumerate(self._predictors.names)}
        tree = tree_to_arrays(
            self._root, feature_indices, lambda node: leaf_indices.get(id(node), -1)
        )
        shape = (len(leaves), len(feature_indices), self._settings.bins)
        partition_hists = self._examples.mapPartitions(
            lambda batches: [compute_histograms(batches, tree, shape)]
        )
        reduce_depth = max(
            1, math.ceil(math.log(partition_hists.getNumPartitions(), TASKS_PER_MERGE))
        )
        return partition_hists.treeReduce(np.add, reduce_depth).swapaxes(0, 1)

    def _split(self, leaf: CandidateLeaf) -> int | None:
        """Apply the leaf's best split and return the smaller child's index, or None if no split qualifies."""
        settings = self._settings
        names = self._predictors.names
        bin_order = self._code_order(leaf.sums)
        left = np.take_along_axis(leaf.sums, bin_order[None], axis=-1).cumsum(axis=-1)
        totals = left[:, :1, -1:]
        right = totals - left
        child_min = np.minimum(left, right)
        allowed = (child_min[ROWS] >= settings.min_leaf_rows) & (
            child_min[CURVATURE] >= self._least_curvature
        )
        rng = random.Random(f"{settings.seed}/{self._index}/{leaf.number}")
        sampled_features = rng.sample(
            names, math.ceil(settings.node_column_share * len(names))
        )
        allowed[~np.isin(names, sampled_features)] = False
        parent_score = self._fit(totals).item()
        gains = np.where(
            allowed, self._fit(left) + self._fit(right) - parent_score, -np.inf
        )
        feature_index, split_index = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature_index, split_index] <= max(
            settings.min_gain, MIN_RELATIVE_GAIN * parent_score
        ):
            return None

        node = leaf.node
        node.gain, node.predictor = (
            float(gains[feature_index, split_index]),
            names[feature_index],
        )
        if node.predictor not in self._predictors.categorical:
            # Place the threshold halfway to the next non-empty bin in the root histogram.
            split_index += (
                1
                + np.flatnonzero(
                    self._all_sums[ROWS, feature_index, split_index + 1 :]
                )[0]
            ) // 2
        node.left_codes = sorted(bin_order[feature_index, : split_index + 1].tolist())
        node.children = [
            Node(self._value(side[:, feature_index, split_index]))
            for side in (left, right)
        ]
        return int(
            right[ROWS, feature_index, split_index]
            < left[ROWS, feature_index, split_index]
        )

    def _code_order(self, hist: np.ndarray) -> np.ndarray:
        """Return each feature's bin codes in split search order.

        Numeric bins keep their order. Categories are sorted by G/H, with those absent from the node last.
        """
        sort_key = np.where(
            hist[ROWS] > 0, hist[GRADIENT] / hist[CURVATURE].clip(min=1), np.inf
        )
        sort_key[~np.isin(self._predictors.names, self._predictors.categorical)] = 0
        return sort_key.argsort(axis=-1, kind="stable")

    def _fit(self, sums: np.ndarray) -> np.ndarray:
        return (
            self._unit * sums[GRADIENT].astype(float) ** 2 / sums[CURVATURE].clip(min=1)
        )

    def _value(self, totals: np.ndarray) -> float:
        gradient, hessian, _ = (self._unit * totals).tolist()
        return leaf_value(
            gradient, hessian, self._settings, self._settings.rate(self._index)
        )


def _prune_to_max_leaves(root: Node, max_leaves: int) -> None:
    """Prune the tree in place to at most `max_leaves` leaves, keeping splits in best-first order by gain."""
    candidates = [root] if root.children else []
    for _ in range(max_leaves - 1):
        if not candidates:
            return
        candidates.sort(key=lambda node: node.gain)
        candidates.extend(
            child for child in candidates.pop().children if child.children
        )
    for node in candidates:
        node.predictor, node.left_codes, node.gain, node.children = None, [], 0.0, []
