"""Fixed-size sketches for cases where storing every group or value would be too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.keys import all_not_null
from clickloom.operators.reshape import feature_name, melt
from clickloom.runtime import files
from clickloom.runtime.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
MERGE_BUCKETS = 256

# Broadcast a count-min sketch row if it has at most this many counters (about 16 MB).
MAX_BROADCAST_COUNTERS = 2**20


@dataclass(frozen=True)
class CountMinSketch:
    """Approximate group counts in a `depth` x `width` counter matrix (Cormode and Muthukrishnan, 2005).

    Each sketch row hashes a group to one counter. The estimate is the minimum of the group's
    counters, so it never undercounts. Keys must be integers.
    """

    keys: Sequence[str]
    width: int
    depth: int
    counters: DataFrame

    @classmethod
    def build(
        cls, rows: DataFrame, keys: Sequence[str], error: float, doubt: float
    ) -> CountMinSketch:
        """Build a sketch that overestimates a group by more than `error` (epsilon) times the total row
        count with probability at most `doubt` (delta). Rows with a null key are excluded.
        """
        width = math.ceil(math.e / error)
        depth = math.ceil(-math.log(doubt))
        slots = F.array(
            *(_counter_index(keys, hash_index, width) for hash_index in range(depth))
        )
        slots_df = rows.filter(all_not_null(keys)).select(
            F.explode(slots).alias("slot")
        )
        return cls(tuple(keys), width, depth, slots_df.groupBy("slot").count())

    def save(self, path: str) -> None:
        """Compute the sketch and write it to a new directory."""
        self.counters.write.parquet(files.join(path, "counters"))
        metadata = {"keys": self.keys, "width": self.width, "depth": self.depth}
        files.write_json(
            self.counters.sparkSession, files.join(path, "shape.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountMinSketch:
        """Load a sketch written by `save`."""
        counters_df = spark.read.schema("slot bigint, count bigint").parquet(
            files.join(path, "counters")
        )
        return cls(
            **files.read_json(spark, files.join(path, "shape.json")),
            counters=counters_df,
        )

    def with_estimate(self, rows: DataFrame) -> DataFrame:
        """Add the approximate count of each row's group as `estimate`, or null if any key is null."""
        result = rows
        for i in range(self.depth):
            slot, count = f"_slot_{i}", f"_count_{i}"
            in_sketch_row = F.col("slot").between(
                i * self.width, (i + 1) * self.width - 1
            )
            counters_df = self.counters.filter(in_sketch_row).toDF(slot, count)
            if self.width <= MAX_BROADCAST_COUNTERS:
                counters_df = F.broadcast(counters_df)
            result = result.withColumn(
                slot, _counter_index(self.keys, i, self.width)
            ).join(counters_df, slot, "left")
        min_count = F.array_min(
            F.array(*(F.zeroifnull(f"_count_{i}") for i in range(self.depth)))
        )
        return result.select(
            *rows.columns, F.when(all_not_null(self.keys), min_count).alias("estimate")
        )


def _counter_index(keys: Sequence[str], hash_index: int, width: int) -> Column:
    hashed = F.xxhash64(F.lit(hash_index), *(F.col(key).cast("bigint") for key in keys))
    return hash_index * width + F.pmod(hashed, F.lit(width))


def heavy_groups(rows: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Return the heavy hitters (groups with at least `share` of all rows) and their exact `count`.

    A count-min sketch prunes nearly all other groups first, so only a few are counted exactly.
    """
    sketch = CountMinSketch.build(rows, keys, error=share / 10, doubt=0.2)
    sketch = replace(sketch, counters=materialize(sketch.counters))
    threshold = math.ceil(round(share * rows.count(), 6))
    candidates_df = sketch.with_estimate(rows.select(*keys)).filter(
        F.col("estimate") >= threshold
    )
    return candidates_df.groupBy(*keys).count().filter(F.col("count") >= threshold)


def distinct_sketches(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's `row_count` and a HyperLogLog `sketch` of its values. Null keys are retained."""
    sketch = F.hll_sketch_agg(value_column, REGISTER_BITS)
    return rows.groupBy(*keys).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up `distinct_sketches` to a subset of its keys, returning each group's `row_count` and `estimate`."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.zeroifnull(estimate).alias("estimate"),
        )
    )


def quantile_edges(rows: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Approximate the edges that split each column's non-null values into `num_bins` equal-frequency bins.

    Returns one row per `feature` and `edge_no`, with the exact non-null count as `filled`. The partial
    KLL sketches are merged in two stages so that no single task has to merge all of them.
    """
    probabilities = F.lit([i / num_bins for i in range(1, num_bins)])
    merged = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    return (
        melt(
            rows,
            columns,
            [F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS)).alias("lane")],
        )
        .filter(F.isnotnull("value"))
        .groupBy("feature_index", "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("feature_index")
        .agg(
            F.sum("n").alias("filled"),
            F.kll_sketch_get_quantile_double(merged, probabilities).alias("edges"),
        )
        .select(
            feature_name(columns),
            "filled",
            F.posexplode("edges").alias("place", "edge"),
        )
        .select("feature", (F.col("place") + 1).alias("edge_no"), "filled", "edge")
    )
