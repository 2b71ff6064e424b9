"""Compact numeric types and other numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each unsigned type to its bit width and the Spark type used to store it.
UNSIGNED_TYPES = {"uint8": (8, "int"), "uint16": (16, "int"), "uint32": (32, "bigint")}

FLOAT_TYPES = {"float32": "float", "float64": "double"}

# Sentinel for null where a number is required. Ids, counts, gaps and variances are never negative.
MISSING = -1


def max_unsigned_value(unsigned_type: str) -> int:
    """Return the maximum value of an unsigned type."""
    bits, _ = UNSIGNED_TYPES[unsigned_type]
    return 2**bits - 1


def cast_with_wraparound(column: Column, target_type: str) -> Column:
    """Cast to a Spark type or one of the types above. Unsigned types wrap around on overflow instead of failing."""
    if target_type not in UNSIGNED_TYPES:
        return column.cast(FLOAT_TYPES.get(target_type, target_type))
    bits, storage_type = UNSIGNED_TYPES[target_type]
    return F.pmod(column.cast("bigint"), F.lit(2**bits)).cast(storage_type)


def nan_as_null(column: Column) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return F.nanvl(column.cast("double"), F.lit(None).cast("double"))


def fill_missing(column: Column) -> Column:
    """Replace nulls with the `MISSING` sentinel."""
    return F.coalesce(column, F.lit(MISSING))


def power_of_two_floor(whole: Column) -> Column:
    """Round an integer down to the nearest power of two. Values below 1 are unchanged."""
    # Adding 0.5 prevents floating-point error in log2 from rounding an exact power of two down.
    power = F.pow(F.lit(2.0), F.floor(F.log2(whole + 0.5)))
    return F.when(whole >= 1, power.cast("bigint")).otherwise(whole.cast("bigint"))


def search_sorted(cuts: Column, place: Column, at_most: int) -> Column:
    """Count the elements of the sorted array `cuts` that are <= `place`, using binary search."""

    def search_step(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(cuts, index + step) <= place
        return F.when(can_advance, index + step).otherwise(index)

    steps = [2**bit for bit in reversed(range(at_most.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), search_step)


def with_cuts_passed(
    rows: DataFrame, name: str, cuts: Column, place: Column, at_most: int
) -> DataFrame:
    """Add the equivalent of `search_sorted` as the column `name`.

    Uses one projection per search step, because Spark codegen supports projections but not lambdas.
    """
    index = F.col(name)
    rows = rows.withColumns({"_sought": place, name: F.lit(0)})
    for bit in reversed(range(at_most.bit_length())):
        can_advance = F.try_element_at(cuts, index + 2**bit) <= F.col("_sought")
        rows = rows.withColumn(
            name, F.when(can_advance, index + 2**bit).otherwise(index)
        )
    return rows.drop("_sought")


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds `margin` to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))
