"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

Each level uses straw2 selection: it picks the child with the highest score `ln(u) / weight`, where `u` is
a hash of the row's key and the child's name (see Weil et al., CRUSH, 2006). Each child receives its
parent's rows in proportion to its weight, and its score is independent of its siblings. When weights
change, rows move only into or out of the subtrees whose weights changed.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.runtime.session import shuffle_partitions

LEVELS = ("region", "rack", "number")
RANGES_PER_PARTITION = 16


@dataclass(frozen=True)
class Shard:
    """A leaf node. A rack's or region's weight is the sum of its shard weights; weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The topology of shards across racks and regions. Shard order does not affect placement."""

    shards: Sequence[Shard]
    seed: int = 0

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of `num_shards` equally weighted shards, filling racks and regions sequentially.

        Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
        also moves rows from other regions to that region's existing shards, which in turn lose a
        similar number of rows to the new shard.
        """
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            [
                Shard(
                    number,
                    f"region-{number // shards_per_region}",
                    f"rack-{number // shards_per_rack}",
                )
                for number in range(num_shards)
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
        key_hash = F.xxhash64(F.lit(self.seed), key.cast("string"))
        return _select_shard(
            key_hash, [shard for shard in self.shards if shard.weight], LEVELS
        )


def _select_shard(
    key_hash: Column, shards: Sequence[Shard], levels: Sequence[str], path: str = ""
) -> Column:
    """Select a shard by recursively choosing the child with the highest straw2 score."""
    if len(shards) == 1:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in shards:
        children.setdefault(f"{path}/{getattr(shard, levels[0])}", []).append(shard)
    names = sorted(children)
    weights = [math.fsum(shard.weight for shard in children[name]) for name in names]
    scores = [
        F.struct(
            _straw2_score(key_hash, name, weight).alias("straw"),
            F.lit(index).alias("place"),
        )
        for index, (name, weight) in enumerate(zip(names, weights), start=1)
    ]
    best_index = F.array_max(F.array(*scores))["place"]
    child_shards = [
        _select_shard(key_hash, children[name], levels[1:], name).cast("string")
        for name in names
    ]
    return F.elt(best_index, *child_shards).cast("int")


def _straw2_score(key_hash: Column, name: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key_hash, F.lit(name)), 11) + 1) / float(
        1 << 53
    )
    return F.log(uniform) / weight


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add a `shard` column and a `slot` column, the row's contiguous zero-based index within its shard.

    Slots are ordered by a hash of the key and the tie-breaker columns in `ties`, giving each shard a
    pseudorandom order that is independent of partitioning. Hash ranges are numbered in parallel, each
    offset by the row count of the preceding ranges. Set `ties` when keys repeat to spread hot keys
    across ranges. `df` is evaluated twice, so it must be deterministic.

    Rows with the same key, including null, share a shard, and duplicate rows get distinct slots.
    Existing `shard` and `slot` columns are replaced. Empty input produces empty output.
    """
    ranges_per_shard = (
        RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession) / len(tree.shards)
    )
    range_bits = max(1, math.ceil(math.log2(ranges_per_shard)))
    sharded_df = df.select(
        F.struct("*").alias("row"),
        tree.shard_of(F.col(key)).alias("shard"),
        F.xxhash64(F.lit(tree.seed), key, *ties).alias("draw"),
    ).withColumn("range", F.shiftright("draw", 64 - range_bits))

    # One row per (shard, range), so the size is bounded by the shard and partition counts, not data volume.
    counts_df = sharded_df.groupBy("shard", "range").count()
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("count")
    offsets_df = F.broadcast(
        counts_df.select("shard", "range", range_offset.alias("start"))
    )

    sort_columns = [F.col("draw"), *(F.col("row")[name] for name in (key, *ties))]
    index_in_range = (
        F.row_number().over(Window.partitionBy("shard", "range").orderBy(*sort_columns))
        - 1
    )
    return sharded_df.join(offsets_df, ["shard", "range"]).select(
        *(F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns),
        "shard",
        (F.col("start") + index_in_range).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as a new Parquet dataset, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
