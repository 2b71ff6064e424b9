"""Detect hot groups that are too large for one task and compute range boundaries for splitting them.

Sampling only affects partitioning. Every row is processed, and results do not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickloom.functions.keys import key_hash
from clickloom.functions.numbers import with_cuts_passed
from clickloom.runtime.session import min_hot_rows, shuffle_partitions, tasks_needed

SAMPLES_PER_HOT_GROUP = 200
SAMPLES_PER_RANGE = 16
CHUNKS_PER_LIMIT = 4
MAX_RANGES = 65_536

# Splitting adds a few small stages per key set, so the minimum group size worth splitting scales with
# the number of key sets, capped at this factor.
MAX_SPLIT_COST = 5


@dataclass(frozen=True)
class HotGroups:
    """Estimated sizes, by key hash, of the groups in one key set that exceed `limit` rows.

    `limit` is at least half the rows per task, so there are at most two hot groups per task,
    regardless of key cardinality. `tasks` is the recommended task count for the table. The object
    is falsy if there are no hot groups.
    """

    keys: frozenset[str]
    sizes: Mapping[int, float]
    limit: int
    tasks: int

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows in hot groups and false otherwise."""
        return key_hash(self.keys).isin(list(self.sizes))

    def salts(self) -> Column:
        """Return the number of salt buckets for the row's group: 1 or a power of two."""
        hashes_by_salt_count: dict[int, list[int]] = {}
        for group_hash, size in self.sizes.items():
            hashes_by_salt_count.setdefault(
                2 ** math.ceil(math.log2(self._pieces(size))), []
            ).append(group_hash)
        num_salts = F.lit(1)
        for salt_count, group_hashes in hashes_by_salt_count.items():
            num_salts = F.when(
                key_hash(self.keys).isin(group_hashes), salt_count
            ).otherwise(num_salts)
        return num_salts

    def cutter(
        self, df: DataFrame, place: Column, name: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that splits hot groups into ranges of `place` and adds the chunk id as `name`.

        Boundaries are quantiles, so gaps in the sort key do not skew the chunks. Other groups get chunk 0.
        """
        hot_row_count = sum(self.sizes.values())
        num_ranges = min(math.ceil(self._pieces(hot_row_count)), MAX_RANGES)
        fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / hot_row_count)
        sample_df = (
            df.filter(self.holds_row())
            .select(place.alias("place"))
            .sample(fraction, seed=1)
        )
        stride = max(1, round(hot_row_count * fraction / num_ranges))
        quantiles = F.filter(
            F.sort_array(F.collect_list("place")), lambda _, i: i % stride == 0
        )
        # Serialize to JSON so that boundaries of any type fit in a single literal.
        boundaries_json = F.lit(sample_df.agg(F.to_json(quantiles)).first()[0])
        boundaries = F.sort_array(
            F.from_json(boundaries_json, ArrayType(sample_df.schema[0].dataType))
        )
        hot_order_key = F.when(self.holds_row(), place)
        return partial(
            with_cuts_passed,
            name=name,
            cuts=boundaries,
            place=hot_order_key,
            at_most=2 * num_ranges,
        )

    def _pieces(self, size: float) -> float:
        return CHUNKS_PER_LIMIT * size / self.limit


class SkewProfile:
    """Detects a table's hot groups for several key sets, using one count and one sample.

    A group is hot if it exceeds half the average rows per task and is large enough to be worth
    splitting. Null is treated as a key value because rows with null keys are shuffled like any others.
    """

    def __init__(self, df: DataFrame, key_sets: Iterable[Sequence[str]]):
        self._rows = df
        self._key_sets = list(dict.fromkeys(map(frozenset, key_sets)))

    def hot(self, keys: Sequence[str]) -> HotGroups:
        """Return the hot groups for one of the key sets. The table is profiled on the first call."""
        return self._measured[frozenset(keys)]

    def hot_share(self, keys: Sequence[str]) -> float:
        """Estimate the fraction of rows in hot groups for one of the key sets."""
        return sum(self.hot(keys).sizes.values()) / max(self._row_count, 1)

    @property
    def fixed_tasks(self) -> int | None:
        """The partition count for a full shuffle, or None to let Spark choose if the rows fit in one task.

        Spark creates at most `spark.sql.shuffle.partitions` partitions and coalesces them by compressed
        size. They would therefore grow with the table and spill in every subsequent sort.
        """
        return (
            self._tasks
            if tasks_needed(self._rows.sparkSession, self._row_count) > 1
            else None
        )

    @property
    def _tasks(self) -> int:
        spark = self._rows.sparkSession
        return max(shuffle_partitions(spark), tasks_needed(spark, self._row_count))

    @cached_property
    def _row_count(self) -> int:
        return self._rows.count()

    @cached_property
    def _measured(self) -> dict[frozenset[str], HotGroups]:
        spark = self._rows.sparkSession
        row_count = self._row_count
        min_split_rows = min_hot_rows(spark) * min(len(self._key_sets), MAX_SPLIT_COST)
        limit = max(min_split_rows, row_count // (2 * self._tasks))
        sizes: list[dict[int, float]] = [{} for _ in self._key_sets]
        if row_count > limit:
            fraction = min(1.0, SAMPLES_PER_HOT_GROUP / limit)
            hashes = F.posexplode(F.array(*map(key_hash, self._key_sets))).alias(
                "key_set", "group"
            )
            counts_df = (
                self._rows.sample(fraction, seed=1)
                .select(hashes)
                .groupBy("key_set", "group")
                .count()
            )
            for key_set, group_hash, count in sorted(
                counts_df.filter(F.col("count") > limit * fraction).collect()
            ):
                sizes[key_set][group_hash] = count / fraction
        num_tasks = min(self._tasks, 1 + CHUNKS_PER_LIMIT * row_count // limit)
        return {
            keys: HotGroups(keys, hot_sizes, limit, num_tasks)
            for keys, hot_sizes in zip(self._key_sets, sizes)
        }
