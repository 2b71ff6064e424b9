"""Join helpers that avoid shuffling text and mitigate skew from hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.runtime.session import shuffle_partitions

SIEVE_SLOTS = 1 << 20
# A key is hot if its rows would fill more than 1 / HOT_KEY_DIVISOR of an average shuffle partition.
HOT_KEY_DIVISOR = 4


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary row, avoiding skew from large groups.

    `groups` is a narrow, materialized table whose `members` column holds the row count per key. Hot
    groups are broadcast, so their rows in `df` are not shuffled. By the pigeonhole principle there are
    fewer than `HOT_KEY_DIVISOR` hot groups per shuffle partition. `how` must be "inner" or "left".
    """
    max_hot_groups = HOT_KEY_DIVISOR * shuffle_partitions(df.sparkSession)
    total_rows = groups.agg(F.sum("members")).first()[0] or 0
    hot_groups = F.broadcast(
        groups.filter(F.col("members") > total_rows // max_hot_groups)
    )
    return df.join(hot_groups, key).unionByName(
        df.join(hot_groups, key, "left_anti").join(groups, key, how)
    )


class BloomFilter:
    """A Bloom filter on the `key` column, used to prefilter wide rows before an exact join.

    The filter is a broadcast table of at most `SIEVE_SLOTS` 64-bit words, with three bits set per key.
    The false positive rate stays low up to about ten million keys. Beyond that it rises, which adds
    work to the exact join but does not affect the result.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._key = key
        slot, mask = self._place(keys_df)
        self._words = keys_df.groupBy(slot.alias("sieve_slot")).agg(
            F.bit_or(mask).alias("sieve_bits")
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives. Null is a regular key."""
        return self._probe(df, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter: the complement of `possible`."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        slot, mask = self._place(df)
        is_match = (self._words.sieve_slot == slot) & (
            self._words.sieve_bits.bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self._words), is_match, how)

    def _place(self, df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(df[self._key])
        one = F.lit(1).cast("long")
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft",
                one,
                F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (40, 48, 56)
        )
        return key_hash.bitwiseAND(SIEVE_SLOTS - 1), first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)
