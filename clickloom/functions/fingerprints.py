"""Content fingerprints for matching persisted results to their source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row hashes are summed in three 20-bit lanes, so 8 trillion rows fit in a bigint without overflow.
LANE_BITS = 20
LANES = 3


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Hash the columns together with their null flags, so the position of a null affects the hash."""
    return F.xxhash64(
        F.lit(len(columns)), *columns, *(F.isnull(column) for column in columns)
    )


def fingerprint(hashes: Column) -> Column:
    """Aggregate row hashes into a string that is independent of row order but sensitive to duplicates."""
    lanes = (F.shiftright(hashes, LANE_BITS * lane) for lane in range(LANES))
    sums = (F.sum(lane.bitwiseAND(2**LANE_BITS - 1)) for lane in lanes)
    return F.concat_ws("-", F.count("*").cast("string"), *map(F.hex, sums))
