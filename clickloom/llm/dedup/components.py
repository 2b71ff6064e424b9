"""Distributed connected components for graphs too large for a single machine.

Every node is assigned a home partition. In each iteration, a partition merges its edges and sends each
node's root (the minimum node known to be connected to it) to that node's home partition. It also
registers one local node with each remote root's partition, to be notified of any smaller root. This is
Hash-to-Min (Rastogi et al., 2013), which converges in a logarithmic number of iterations, except that
registration is per partition rather than per node. As a result, even very large components stay
distributed across all partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import mix64
from clickloom.runtime.scratch import ScratchFolder
from clickloom.runtime.session import shuffle_partitions

EDGES_PER_PARTITION = 500_000
_NO_PARTITION = -1
_MESSAGE_SCHEMA = "home int, node long, other long, own boolean, changed boolean"


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return (node, component) for every node in `edges`, a materialized (node, other) table.

    Each component is identified by one of its nodes. The result is valid for the lifetime of `scratch`.
    """
    num_partitions = max(
        shuffle_partitions(edges.sparkSession), -(-edges.count() // EDGES_PER_PARTITION)
    )
    unassigned_edges = edges.select(F.lit(_NO_PARTITION).alias("home"), "node", "other")
    messages = unassigned_edges.mapInArrow(
        partial(_merge_each_batch, num_partitions), _MESSAGE_SCHEMA
    )
    registered = False
    while True:
        shuffled = messages.select("home", "node", "other").repartitionById(
            num_partitions, "home"
        )
        messages = scratch.keep(
            shuffled.mapInArrow(
                partial(_merge_partition, num_partitions), _MESSAGE_SCHEMA
            )
        )
        if registered and not messages.agg(F.bool_or("changed")).first()[0]:
            return messages.filter("own").select(
                "node", F.col("other").alias("component")
            )
        registered = True


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, for nodes 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _merge_each_batch(
    homes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_partition(homes, [batch])


def _merge_partition(
    homes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    # Rank nodes by hash so that a chain of consecutive ids is not a worst case.
    hashes, first_indices, inverse = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    partition_ids = (hashes % np.uint64(homes)).astype(np.int32)
    src, dst = inverse.reshape(2, -1)
    roots = find_component_roots(len(nodes), src, dst)

    is_local = partition_ids == edges["home"][0].as_py()
    local_with_remote_root = np.flatnonzero(is_local & ~is_local[roots])
    subscribers = local_with_remote_root[
        np.unique(roots[local_with_remote_root], return_index=True)[1]
    ]
    output_indices = np.concatenate([np.arange(len(nodes)), subscribers])
    yield pa.record_batch(
        {
            "home": np.concatenate([partition_ids, partition_ids[roots[subscribers]]]),
            "node": nodes[output_indices],
            "other": nodes[roots[output_indices]],
            "own": np.concatenate([is_local, np.zeros(len(subscribers), bool)]),
            "changed": np.full(len(output_indices), (roots[src] != dst).any()),
        }
    )
