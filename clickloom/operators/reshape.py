"""Unpivot columns to long format so that a single narrow aggregation covers all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str | Column] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot `columns` into rows of `id_columns`, `feature_index` and `value`.

    Unlike `DataFrame.unpivot`, this identifies each column by index, which is cheaper to group by.
    """
    values = F.array(*(F.col(column).cast(value_type) for column in columns)).cast(
        f"array<{value_type}>"
    )
    return df.select(*id_columns, F.posexplode(values).alias("feature_index", "value"))


def feature_name(columns: Sequence[str]) -> Column:
    """Return a `feature` column that maps `feature_index` to its column name."""
    return (
        F.lit(list(columns))
        .cast("array<string>")[F.col("feature_index")]
        .alias("feature")
    )


def reindex_by_feature(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add feature names to a per-feature summary, with a row of nulls for each missing feature."""
    range_df = df.sparkSession.range(len(columns), numPartitions=1)
    index_df = range_df.select(F.col("id").cast("int").alias("feature_index"))
    return index_df.join(df, "feature_index", "left").select(feature_name(columns), "*")


def with_pushdown_barrier(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Add columns via a single-row generator so that predicate pushdown cannot inline them into filters."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))
