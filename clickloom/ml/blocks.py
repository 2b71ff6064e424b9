"""Storage for large boosting datasets, encoded once as blocks of one-byte bin codes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.ml.block_math import (
    NUM_CODES,
    Block,
    Examples,
    RoutingTable,
    Split,
    from_bytes,
    compute_margins,
    take,
    to_bytes,
    xxh64,
)
from clickloom.ml.margins import TREES_PER_CHECKPOINT
from clickloom.ml.model import MARGIN_LIMIT, BoostedModel
from clickloom.ml.ranking import Scores, auc_by_set
from clickloom.ml.trees import Node
from clickloom.ml.weights import ClassWeights
from clickloom.runtime.scratch import ScratchFolder

DRAW_STEPS = 2**40

ROWS_PER_BLOCK = 2**14
BLOCKS_PER_BATCH = 4

SCHEMA = "is_valid boolean, " + ", ".join(f"{name} binary" for name in Block._fields)

# Rows are large and readers decode a whole row group at once, so limit row groups to a few megabytes.
PARQUET_OPTIONS = {
    "parquet.block.size": str(2**21),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


class CachedBatches(NamedTuple):
    """Cached training and validation RDDs, in which each element is a batch of deserialized blocks."""

    train: RDD[Block]
    valid: RDD[Block]

    def unpersist(self) -> None:
        """Unpersist both RDDs."""
        for rdd in self:
            rdd.unpersist()


class BlockTable:
    """A table on shared storage with the model's features, `label`, `draw` and `is_valid` packed in blocks.

    Each table row holds thousands of input rows, which avoids per-row JVM work after the first pass.
    Margins are computed from the last checkpoint plus the trees added since, and the table is rewritten only
    every `TREES_PER_CHECKPOINT` trees. It is cached on first read and reread only if an executor is lost.
    """

    def __init__(self, df: DataFrame, model: BoostedModel):
        self.binning = model.binning
        self._trees = [
            tree_to_arrays(round_.tree, model.binning.slots) for round_ in model.rounds
        ]
        self._scratch = ScratchFolder(df.sparkSession, "blocks")
        self._stored = self._scratch.keep(_pack_blocks(df, model), **PARQUET_OPTIONS)
        self._batches = _cache_batches(self._stored)
        self._store_if_due()

    def add(self, tree: Node) -> None:
        """Add a tree's predictions to the margins."""
        self._trees = [*self._trees, tree_to_arrays(tree, self.binning.slots)]
        self._store_if_due()

    def margins(self, include_train: bool) -> DataFrame:
        """Return `is_valid`, `label` and `margin` for validation rows and, optionally, training rows."""

        def decode_margins(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                values = np.frombuffer(row["margins"][0].as_py())
                yield row.set_column(
                    2, "margins", pa.ListArray.from_arrays([0, len(values)], values)
                )

        def to_row(scores: Scores) -> tuple[bool, int, bytes]:
            return scores.split_name == "valid", scores.label, scores.values.tobytes()

        # Exploding a few large arrays in Spark is much faster than transferring many small rows from Python.
        schema = "is_valid boolean, label int, margins {}"
        packed_df = (
            self._log_odds(include_train).map(to_row).toDF(schema.format("binary"))
        )
        arrays_df = packed_df.mapInArrow(decode_margins, schema.format("array<double>"))
        return arrays_df.select(
            "is_valid", "label", F.explode("margins").alias("margin")
        )

    def auc(self, include_train: bool) -> dict[str, float]:
        """Compute the exact AUC for the 'valid' split and, optionally, the 'train' split."""
        return auc_by_set(self._log_odds(include_train))

    def examples(
        self,
        feature_names: Sequence[str],
        weights: ClassWeights,
        unit: float,
        share: float,
        salt: str,
    ) -> RDD[Examples]:
        """Sample a fraction `share` of each training batch, seeded by `salt`. `unit` quantizes derivatives."""
        trees = self._trees
        feature_indices = [self.binning.slots[name] for name in feature_names]
        scaled_weights = np.array([weights.negative, weights.positive]) / unit

        def sample_block(block: Block) -> Examples:
            buckets = xxh64(salt.encode(), block.draw) & (DRAW_STEPS - 1)
            sampled_rows = np.flatnonzero(buckets < share * DRAW_STEPS)
            label = block.label.take(sampled_rows)
            margin = compute_margins(block, trees).take(sampled_rows)
            score = 1 / (1 + np.exp(-margin.clip(-MARGIN_LIMIT, MARGIN_LIMIT)))
            return Examples(
                block.codes[feature_indices].take(sampled_rows, axis=1),
                label,
                score,
                scaled_weights,
            )

        return self._batches.train.map(sample_block)

    def close(self) -> None:
        """Unpersist the cached batches and delete the table."""
        self._batches.unpersist()
        self._scratch.remove()

    def _log_odds(self, include_train: bool) -> RDD[Scores]:
        """Return margins by split and label, clipped so that they rank the same as the probabilities."""
        trees = self._trees

        def group_by_label(split_name: str, block: Block) -> list[Scores]:
            margin = compute_margins(block, trees).clip(-MARGIN_LIMIT, MARGIN_LIMIT)
            return [
                Scores(split_name, label, margin[block.label == label])
                for label in (0, 1)
            ]

        valid_rdd = self._batches.valid.flatMap(partial(group_by_label, "valid"))
        train_rdd = self._batches.train.flatMap(partial(group_by_label, "train"))
        return train_rdd.union(valid_rdd) if include_train else valid_rdd

    def _store_if_due(self) -> None:
        trees = self._trees
        if len(trees) < TREES_PER_CHECKPOINT:
            return

        def update_margins(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record in (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            ):
                block = from_bytes([record])
                updated_block = block._replace(margin=compute_margins(block, trees))
                yield pa.RecordBatch.from_pylist([record | to_bytes(updated_block)])

        old_scratch, self._scratch = self._scratch, ScratchFolder(
            self._stored.sparkSession, "blocks"
        )
        self._stored = self._scratch.keep(
            self._stored.mapInArrow(update_margins, SCHEMA), **PARQUET_OPTIONS
        )
        self._batches.unpersist()
        self._trees, self._batches = [], _cache_batches(self._stored)
        old_scratch.remove()


def tree_to_arrays(
    tree: Node,
    feature_indices: Mapping[str, int],
    value: Callable[[Node], float] = lambda node: node.value,
) -> RoutingTable:
    """Flatten a tree into arrays, using `feature_indices` to locate each feature. Leaves point to themselves."""
    nodes = list(tree.nodes())
    node_ids = {id(node): node_id for node_id, node in enumerate(nodes)}
    children = np.empty((len(nodes), NUM_CODES), dtype=np.intp)
    splits = []
    for node_id, node in enumerate(nodes):
        left, right = (node_ids[id(child)] for child in node.children or [node, node])
        children[node_id] = right
        children[node_id, node.left_codes] = left
        if node.children:
            is_threshold = node.left_codes == list(range(len(node.left_codes) or 1))
            rule = (
                len(node.left_codes) - 1
                if is_threshold
                else (children[node_id] == left).tobytes()
            )
            splits.append(Split(node_id, left, right, rule))
    features = np.array([feature_indices.get(node.predictor, 0) for node in nodes])
    return RoutingTable(
        tree.depth(),
        features,
        children.ravel(),
        np.array([value(node) for node in nodes]),
        splits[::-1],
    )


def _cache_batches(blocks_df: DataFrame) -> CachedBatches:
    def read_batches(rows: Iterable) -> Iterator[Block]:
        row_iter = iter(rows)
        while chunk := list(islice(row_iter, BLOCKS_PER_BATCH)):
            block = from_bytes(chunk)
            yield (
                block
                if np.ptp(block.margin)
                else block._replace(margin=block.margin[:1])
            )

    rdds = (
        blocks_df.filter(F.col("is_valid") == is_valid).rdd.mapPartitions(read_batches)
        for is_valid in (False, True)
    )
    return CachedBatches(*(rdd.persist(StorageLevel.MEMORY_AND_DISK) for rdd in rdds))


def _pack_blocks(df: DataFrame, model: BoostedModel) -> DataFrame:
    """Pack rows into separate training and validation blocks, initialized with the model's base margin."""
    encode = model.binning.encoder()
    num_features = len(model.binning.slots)
    base_margin = model.base_margin

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = [
                values.take(indices)
                for values in (column.flatten() for column in batch.columns)
                for indices in np.arange(len(values)).reshape(len(batch), -1).T.copy()
            ]
            is_valid, label, key_hash = (
                column.to_numpy() for column in columns[num_features:]
            )
            codes = encode(columns[:num_features]).T[:num_features]
            full_block = Block(codes, label, key_hash, np.full(len(batch), base_margin))
            for is_valid_split in (False, True):
                indices = np.flatnonzero(is_valid == is_valid_split)
                for start in range(0, len(indices), ROWS_PER_BLOCK):
                    block = take(full_block, indices[start : start + ROWS_PER_BLOCK])
                    yield pa.RecordBatch.from_pylist(
                        [{"is_valid": is_valid_split} | to_bytes(block)]
                    )

    # The hash of `draw` is the seed for hashing the salt, so sampling matches `xxhash64(draw, salt)`.
    internal_cols = [
        F.col("is_valid").cast("bigint"),
        F.col("label").cast("bigint"),
        F.xxhash64("draw"),
    ]
    inputs = [*model.binning.inputs(), *internal_cols]
    num_numeric = len(model.binning.edges)
    # Spark transfers two array columns to Python much faster than dozens of scalar columns.
    doubles = F.array(*inputs[:num_numeric]).cast("array<double>")
    integers = F.array(*inputs[num_numeric:])
    return df.select(doubles.alias("numbers"), integers.alias("whole")).mapInArrow(
        pack, SCHEMA
    )
