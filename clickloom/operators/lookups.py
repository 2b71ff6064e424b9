"""Aggregate lookup tables and skew-aware many-to-one joins."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegralType, StringType

from clickloom.functions.keys import all_not_null, key_hash
from clickloom.operators.features import GroupFeature
from clickloom.operators.key_sets import (
    group_by_key_set,
    sort_finest_first,
    most_common_keys,
    filter_by_partition_keys,
    filter_by_keys,
)
from clickloom.operators.skew import SkewProfile
from clickloom.runtime.session import (
    broadcast_bytes,
    fits_broadcast,
    shuffle_partitions,
)

SALT = "_salt"
SALT_COUNT = "_spread"
PARTITION = "_partition"

# For up to this many rows, keys are pushed down to the table scan as an IN filter.
MAX_LISTED_ROWS = 5000
ROWS_PER_SORTED_PAGE = 1000

# Above that limit, keys are hashed into a Bloom filter of at most 16 MB, which is broadcast in slices.
BLOOM_BITS_PER_ROW = 16
MAX_SIEVE_BITS = 2**27
BITS_PER_BUCKET = 2**15
BYTES_PER_SLICE = 256

# Minimum number of key sets for co-partitioning to pay off.
MIN_KEY_SETS_TO_SHARE = 3

# An in-memory row uses one word per column, plus one for its null bitmap.
WORD_BYTES = 8


class KeyedTable(NamedTuple):
    """A table with at most one row for each combination of `keys`."""

    keys: Sequence[str]
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        """The non-key columns that a join with this table adds."""
        return [column for column in self.rows.columns if column not in self.keys]

    def matching(self, df: DataFrame) -> KeyedTable:
        """Filter the table to the keys present in `df`, which may have only a subset of the key columns.

        If `df` is small, the table is not shuffled and integer keys are pushed down to its scan. For a
        table written by `write_sorted`, this skips pages that cannot match. If `df` is large, a Bloom
        filter drops most non-matching rows before the shuffle.
        """
        keys_df = df.select([key for key in self.keys if key in df.columns]).dropna()
        lookup_df = self.rows
        key_rows = keys_df.limit(MAX_LISTED_ROWS + 1).collect()
        if len(key_rows) > MAX_LISTED_ROWS:
            lookup_df = _prefilter_by_key_hash(lookup_df, keys_df)
            return KeyedTable(
                self.keys, lookup_df.join(keys_df.distinct(), keys_df.columns, "semi")
            )
        for field in keys_df.schema:
            if isinstance(field.dataType, IntegralType):
                in_list = (
                    ", ".join(map(str, {row[field.name] for row in key_rows})) or "NULL"
                )
                lookup_df = lookup_df.filter(f"`{field.name}` IN ({in_list})")
        return KeyedTable(
            self.keys, lookup_df.join(F.broadcast(keys_df), keys_df.columns, "semi")
        )

    def write_sorted(self, path: str) -> None:
        """Write the table as new Parquet files, each sorted by key and with small pages."""
        writer = self.rows.sortWithinPartitions(*self.keys).write
        writer.option("parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE).parquet(
            path
        )

    def typed_like(self, df: DataFrame) -> KeyedTable:
        """Cast the key columns to their types in `df`, so that both sides hash identically."""
        casts = {key: F.col(key).try_cast(df.schema[key].dataType) for key in self.keys}
        return KeyedTable(self.keys, self.rows.withColumns(casts))


def build_aggregate_tables(
    df: DataFrame, features: Iterable[GroupFeature]
) -> list[KeyedTable]:
    """Build one table per key set, with a row per group and a column per feature.

    Spark performs partial aggregation before the shuffle, so a hot group costs no more than others.
    """
    tables = []
    for keys, key_features in group_by_key_set(features).items():
        aggs = [feature.output(feature.aggregate()) for feature in key_features]
        tables.append(
            KeyedTable(keys, df.filter(all_not_null(keys)).groupBy(*keys).agg(*aggs))
        )
    return tables


def join_keyed_tables(
    df: DataFrame, tables: Iterable[KeyedTable], share_from: int = MIN_KEY_SETS_TO_SHARE
) -> DataFrame:
    """Left-join the lookup tables to `df`. Rows with null or unmatched keys get null values.

    Large tables with overlapping keys share a single shuffle of `df` if they span at least `share_from`
    key sets. Both `df` and the tables are also scanned for size and skew statistics, so they should be
    cheap to read.
    """
    tables = [table.typed_like(df) for table in tables]
    columns = [*df.columns, *(name for table in tables for name in table.values)]
    small, large = _split_by_broadcast_threshold(tables)
    partition_keys = most_common_keys(group_by_key_set(large), share_from)
    skew = SkewProfile(df, filter(None, [partition_keys, *group_by_key_set(large)]))
    if partition_keys:
        copartitioned_tables = filter_by_partition_keys(large, partition_keys)
        large = [table for table in large if table not in copartitioned_tables]
        df = _copartitioned_join(df, partition_keys, copartitioned_tables, skew)
    return _salted_join(df, small, large, skew).select(columns)


def skew_join(
    df: DataFrame, tables: Iterable[KeyedTable], skew: SkewProfile
) -> DataFrame:
    """Left-join each table to `df`, salting the hot keys of `df` across several tasks.

    Table sizes are estimated first, and the smallest tables are broadcast. Join keys must have the same
    types on both sides.
    """
    return _salted_join(df, *_split_by_broadcast_threshold(list(tables)), skew)


def _prefilter_by_key_hash(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `table` with a single-hash Bloom filter on the integer keys of `keys_df`. May keep false positives."""
    keys = [
        F.col(key).cast("bigint")
        for key in keys_df.columns
        if all(
            isinstance(side.schema[key].dataType, IntegralType)
            for side in (table, keys_df)
        )
    ]
    if not keys or broadcast_bytes(table.sparkSession) < 0 or fits_broadcast(table):
        return table
    bit_index = F.pmod(
        F.xxhash64(*keys),
        F.lit(min(BLOOM_BITS_PER_ROW * keys_df.count(), MAX_SIEVE_BITS)),
    )
    slices_per_bucket = BITS_PER_BUCKET // (8 * BYTES_PER_SLICE)
    bloom_df = (
        keys_df.groupBy(F.floor(bit_index / BITS_PER_BUCKET).alias("bucket"))
        .agg(F.bitmap_construct_agg(bit_index % BITS_PER_BUCKET).alias("bitmap"))
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(slices_per_bucket - 1)))
        )
        .select(
            (F.col("bucket") * slices_per_bucket + F.col("part")).alias("_slice"),
            F.substring(
                "bitmap", F.col("part") * BYTES_PER_SLICE + 1, BYTES_PER_SLICE
            ).alias("_bytes"),
        )
    )
    byte_index = F.shiftright("_bit", 3)
    byte = F.conv(
        F.hex(F.substring("_bytes", byte_index % BYTES_PER_SLICE + 1, 1)), 16, 10
    ).cast("int")
    is_set = (F.col("_slice") == F.floor(byte_index / BYTES_PER_SLICE)) & (
        F.getbit(byte, F.col("_bit") % 8) == 1
    )
    return (
        table.withColumn("_bit", bit_index.cast("int"))
        .join(F.broadcast(bloom_df), is_set, "semi")
        .drop("_bit")
    )


def _split_by_broadcast_threshold(
    tables: Sequence[KeyedTable],
) -> tuple[list[KeyedTable], list[KeyedTable]]:
    """Split the tables into the smallest ones that together fit Spark's broadcast threshold, and the rest.

    By default, Spark compares each table's compressed size with the threshold separately. However, all
    of a query's broadcasts are held in memory at once, uncompressed.
    """
    remaining_bytes = broadcast_bytes(tables[0].rows.sparkSession) if tables else -1
    if remaining_bytes < 0:
        return [], list(tables)
    row_size_dfs = (
        table.rows.select(
            F.lit(index).alias("table"), _estimate_row_bytes(table.rows).alias("bytes")
        )
        for index, table in enumerate(tables)
    )
    sizes = Counter(
        dict(
            reduce(DataFrame.union, row_size_dfs)
            .groupBy("table")
            .sum("bytes")
            .collect()
        )
    )
    small, large = [], []
    for index in sorted(range(len(tables)), key=sizes.__getitem__):
        remaining_bytes -= sizes[index]
        (small if remaining_bytes >= 0 else large).append(tables[index])
    return small, large


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    size = F.lit(WORD_BYTES * (1 + len(df.columns)))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            size += WORD_BYTES * F.zeroifnull(F.array_size(field.name))
    return size


def _salted_join(
    df: DataFrame,
    small: Sequence[KeyedTable],
    large: Sequence[KeyedTable],
    skew: SkewProfile,
) -> DataFrame:
    """Sort-merge join the large tables, salting hot keys, then broadcast join the small ones.

    Salting is needed because adaptive query execution does not split a skewed join whose other side ends
    in an aggregation. The partition count scales with the row count, so each task sorts without spilling.
    """
    dfs_by_keys = {
        keys: [table.rows for table in tables]
        for keys, tables in group_by_key_set(large).items()
    }
    hot_groups_by_keys = {keys: skew.hot(keys) for keys in dfs_by_keys}
    if any(hot_groups_by_keys.values()):
        # Salt by input partition ID: unlike a row hash it also spreads duplicate rows, and it is stable
        # across retries. Capture it before the first join, since every join merges some partitions.
        df = df.withColumn(SALT_COUNT, F.spark_partition_id())
    for keys, lookup_dfs in dfs_by_keys.items():
        join_keys = list(keys)
        if hot_groups := hot_groups_by_keys[keys]:
            df = df.withColumn(SALT, F.pmod(SALT_COUNT, hot_groups.salts()))
            all_salts = F.explode(F.sequence(F.lit(0), hot_groups.salts() - 1))
            lookup_dfs, join_keys = [
                lookup_df.withColumn(SALT, all_salts) for lookup_df in lookup_dfs
            ], [*keys, SALT]
        if num_partitions := skew.fixed_tasks:
            df, *lookup_dfs = (
                side.repartition(num_partitions, *join_keys)
                for side in (df, *lookup_dfs)
            )
        for lookup_df in lookup_dfs:
            df = df.join(lookup_df.hint("merge"), join_keys, "left")
    for table in small:
        df = df.join(F.broadcast(table.rows), list(table.keys), "left")
    return df.drop(SALT, SALT_COUNT)


def _copartitioned_join(
    df: DataFrame,
    anchor: Sequence[str],
    tables: Sequence[KeyedTable],
    skew: SkewProfile,
) -> DataFrame:
    """Join tables whose keys all include `anchor`, partitioning every side by those columns once.

    Partition keys that are hot in `df` or in the tables fall back to salted joins.
    """
    table_keys_df = reduce(
        DataFrame.union, (table.rows.select(*anchor) for table in tables)
    )
    hot_groups = [
        hot
        for hot in (skew.hot(anchor), SkewProfile(table_keys_df, [anchor]).hot(anchor))
        if hot
    ]
    is_hot = reduce(lambda acc, hot: acc | hot.holds_row(), hot_groups, F.lit(False))
    num_partitions = skew.fixed_tasks or shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(key_hash(anchor), F.lit(num_partitions)).cast("int")

    # Spark reuses partitioning by ID for any join whose keys include the ID. It would not reuse
    # hash partitioning on a subset of the join keys.
    def repartition_cold_rows(side: DataFrame) -> DataFrame:
        cold_df = side.filter(~is_hot).withColumn(PARTITION, partition_id)
        return cold_df.repartitionById(num_partitions, PARTITION)

    joined_df = repartition_cold_rows(df)
    for first_key, *other_keys in sort_finest_first(anchor, group_by_key_set(tables)):
        for table in filter_by_keys(tables, [first_key, *other_keys]):
            joined_df = joined_df.join(
                repartition_cold_rows(table.rows).hint("merge"),
                [first_key, PARTITION, *other_keys],
                "left",
            )
    joined_df = joined_df.drop(PARTITION)
    if not hot_groups:
        return joined_df
    hot_tables = [KeyedTable(table.keys, table.rows.filter(is_hot)) for table in tables]
    return joined_df.unionByName(skew_join(df.filter(is_hot), hot_tables, skew))
