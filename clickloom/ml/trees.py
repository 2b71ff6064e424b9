"""Decision trees for boosting: trained with MLlib, stored as dataclasses and evaluated on binned rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.ml.binning import CODES_PER_WORD, Binning
from clickloom.ml.predictors import Predictors
from clickloom.ml.settings import BoostingSettings

# MLlib takes the minimum leaf weight as a fraction of the total weight, and requires it to be below 0.5.
MAX_LEAF_FRACTION = 0.499


@dataclass
class Node:
    """A tree node. A leaf adds `value` to the margin; a split routes bins in `left_codes` to its first child."""

    value: float
    predictor: str | None = None
    left_codes: list[int] = field(default_factory=list)
    gain: float = 0.0
    children: list[Node] = field(default_factory=list)

    @classmethod
    def from_dict(cls, data: dict) -> Node:
        """Deserialize a tree from its `dataclasses.asdict` representation."""
        return cls(
            **{**data, "children": [cls.from_dict(child) for child in data["children"]]}
        )

    def nodes(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.nodes()

    def splits(self) -> list[Node]:
        """Return the internal (non-leaf) nodes."""
        return [node for node in self.nodes() if node.children]

    def depth(self) -> int:
        """Return the number of splits on the longest path to a leaf."""
        return max((1 + child.depth() for child in self.children), default=0)


def grow_tree(
    rows: DataFrame,
    total_curvature: float | None,
    predictors: Predictors,
    binning: Binning,
    settings: BoostingSettings,
    index: int,
) -> Node:
    """Fit the tree at `index` on rows with `codes` and the loss's `gradient` and `curvature` (Hessian).

    Fitting a regression tree to gradient / curvature, weighted by curvature, performs a Newton step: with
    G and H the gradient and Hessian sums, leaves predict G/H and splits maximize the gain in G^2/H
    (Friedman, Hastie and Tibshirani, 2000). `total_curvature` is only needed for `min_leaf_weight`.
    """
    codes = F.array(
        *(
            binning.code_of(name, F.col("codes")).cast("double")
            for name in predictors.names
        )
    )
    newton_step = F.col("gradient") / F.col("curvature")
    train_df = rows.select(
        predictors.pack(codes, binning.code_counts),
        newton_step.alias("label"),
        "curvature",
    )
    min_weight_fraction = min(
        settings.min_leaf_weight / (total_curvature or 1.0), MAX_LEAF_FRACTION
    )
    # Use a single-tree forest because MLlib's decision tree does not support per-split feature sampling.
    regressor = RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        weightCol="curvature",
        featureSubsetStrategy=str(float(settings.node_column_share)),
        maxDepth=settings.max_depth,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        minWeightFractionPerNode=min_weight_fraction,
        seed=settings.seed + index,
    )
    try:
        # MLlib scans its input three times, so persist it to avoid repeating sampling and vector assembly.
        forest = regressor.fit(train_df.persist())
    except IllegalArgumentException as error:
        max_categories = max(
            (binning.code_counts[name] for name in predictors.categorical), default=1
        )
        if (row_count := rows.count()) < max_categories:
            raise ValueError(
                f"too few rows: {row_count} were drawn for {max_categories} categories"
            ) from error
        raise
    finally:
        train_df.unpersist()
    # PySpark does not expose tree nodes, so read them from the JVM model.
    java_root = forest.trees[0]._java_obj.rootNode()
    return _convert_mllib_tree(
        rows.sparkSession, java_root, predictors, settings, settings.rate(index)
    )


def leaf_value(
    gradient_sum: float,
    hessian_sum: float,
    settings: BoostingSettings,
    learning_rate: float,
) -> float:
    """Compute a leaf's L1/L2-regularized Newton step, scaled by the learning rate."""
    thresholded_gradient = math.copysign(
        max(abs(gradient_sum) - settings.l1, 0.0), gradient_sum
    )
    return learning_rate * thresholded_gradient / (hessian_sum + settings.l2)


def _convert_mllib_tree(
    spark: SparkSession,
    java_root,
    predictors: Predictors,
    settings: BoostingSettings,
    learning_rate: float,
) -> Node:
    """Convert an MLlib tree to a `Node` tree, expanding leaves best-first by gain up to the leaf limit."""
    java_arrays = getattr(spark._jvm, "java.util.Arrays")
    candidates = []

    def create_leaf(java_node) -> Node:
        hessian_sum = java_node.impurityStats().count()
        node = Node(
            leaf_value(
                java_node.prediction() * hessian_sum,
                hessian_sum,
                settings,
                learning_rate,
            )
        )
        if (
            java_node.numDescendants()
            and (gain := java_node.gain() * hessian_sum) > settings.min_gain
        ):
            candidates.append((gain, node, java_node))
        return node

    root = create_leaf(java_root)
    for _ in range((settings.max_leaves or 2**settings.max_depth) - 1):
        if not candidates:
            break
        candidates.sort(key=lambda candidate: candidate[0])
        gain, node, java_node = candidates.pop()
        split = java_node.split()
        node.gain, node.predictor = gain, predictors.names[split.featureIndex()]
        if node.predictor in predictors.categorical:
            node.left_codes = [
                int(code)
                for code in json.loads(java_arrays.toString(split.leftCategories()))
            ]
        else:
            node.left_codes = list(range(math.floor(split.threshold()) + 1))
        node.children = [
            create_leaf(java_node.leftChild()),
            create_leaf(java_node.rightChild()),
        ]
    return root


def add_tree(rows: DataFrame, tree: Node, binning: Binning) -> DataFrame:
    """Evaluate the tree on each row's `codes` and add the leaf value to `margin`, entirely in the JVM.

    The tree is embedded in the query plan as lookup arrays, with one projection per level. Trees of the
    same depth therefore share their generated code, which the JVM only has to compile once.
    """
    num_words = math.ceil(max(binning.code_counts.values()) / 64)
    depth, node_slots, left_bitmasks, left, right, values = _flatten_tree(
        tree, binning.slots, 64 * num_words
    )
    word_indices, byte_offsets = (
        _table(indices, "int") for indices in np.divmod(node_slots, CODES_PER_WORD)
    )
    code = f"int(shiftright(codes[{word_indices}[_node]], 8 * {byte_offsets}[_node]) & 255)"
    # Each node's bitmask starts at the most significant bit of its first word.
    mask_word = f"{_table(left_bitmasks.view('>i8'), 'bigint')}[_node * {num_words} + ({code} >> 6)]"
    next_node = f"{_table(np.column_stack([right, left]), 'int')}[2 * _node + getbit({mask_word}, ~{code} & 63)]"
    routed_df = rows.withColumn("_node", F.lit(0))
    for _ in range(depth):
        routed_df = routed_df.withColumn("_node", F.expr(next_node))
    return routed_df.withColumn(
        "margin", F.expr(f"margin + {_table(values, 'double')}[_node]")
    ).drop("_node")


def _table(values: np.ndarray, element_type: str) -> str:
    """Return a SQL expression that builds a constant array from a single JSON literal."""
    return (
        f"from_json('{json.dumps(values.ravel().tolist())}', 'array<{element_type}>')"
    )


def sum_of_trees(trees: Sequence[Node], binning: Binning, row_codes: Column) -> Column:
    """Return the sum of all tree predictions for each row's bin codes.

    Thousands of trees are too large for code generation, so they are traversed in a vectorized Arrow UDF.
    """
    if not trees:
        return F.lit(0.0)
    stride = binning.bytes_per_row
    num_bins = max(binning.code_counts.values())
    flat_trees = [_flatten_tree(tree, binning.slots, num_bins) for tree in trees]

    # The UDF references nothing in this package, so executors need only NumPy and Arrow.
    @F.arrow_udf("double")
    def walk_trees(rows: pa.Array) -> pa.Array:
        codes = rows.flatten().to_numpy().astype("<i8", copy=False).view(np.uint8)
        row_offsets = np.arange(len(rows)) * stride
        totals = np.zeros(len(rows))
        for depth, node_slots, left_bitmasks, left, right, values in flat_trees:
            goes_left = np.unpackbits(left_bitmasks, axis=1, count=num_bins)
            child_lookup = np.where(goes_left, left[:, None], right[:, None]).ravel()
            node_indices = np.zeros(len(rows), dtype=np.intp)
            for _ in range(depth):
                node_indices = child_lookup[
                    node_indices * num_bins
                    + codes[row_offsets + node_slots[node_indices]]
                ]
            totals += values[node_indices]
        return pa.array(totals)

    return walk_trees(row_codes)


def _flatten_tree(tree: Node, slots: Mapping[str, int], num_bins: int) -> tuple:
    """Flatten a tree into arrays indexed by node. Leaves point to themselves, so extra steps are no-ops."""
    nodes = list(tree.nodes())
    index_by_id = {id(node): index for index, node in enumerate(nodes)}
    children = [
        [index_by_id[id(child)] for child in node.children or [node, node]]
        for node in nodes
    ]
    left, right = np.array(children).T
    goes_left = np.zeros((len(nodes), num_bins), dtype=bool)
    for index, node in enumerate(nodes):
        goes_left[index, node.left_codes] = True
    node_slots = np.array([slots.get(node.predictor, 0) for node in nodes])
    values = np.array([node.value for node in nodes])
    return tree.depth(), node_slots, np.packbits(goes_left, axis=1), left, right, values
