"""Point-in-time group features, computed as of each row to avoid look-ahead leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickloom.operators.features import (
    Count,
    DistinctCount,
    GroupFeature,
    Mean,
    RunningCount,
    RunningSum,
    Variance,
    filter_by_kind,
)
from clickloom.operators.grouped import add_features
from clickloom.runtime.scratch import materialize


def add_past_features(
    df: DataFrame,
    features: Sequence[GroupFeature],
    order_by: Sequence[str | Column] = ("row_id",),
) -> DataFrame:
    """Add each feature as `<name>_past`, computed over the current and preceding rows of its group.

    All feature kinds are derived from running sums. Means and variances require integers of up to 12
    digits. Their sums are exact, so appending rows never changes an existing value, even by rounding.
    """
    for feature in filter_by_kind(features, Mean) + filter_by_kind(features, Variance):
        if not isinstance(df.schema[feature.value].dataType, IntegralType):
            raise TypeError(f"{feature.name} needs whole numbers")
    prepared_df = df
    if distinct_counts := filter_by_kind(features, DistinctCount):
        repeat_counts = [
            RunningCount(f.columns, f.value, alias=_repeats(f)) for f in distinct_counts
        ]
        prepared_df = materialize(add_features(df, repeat_counts, order_by))

    terms: dict[str, Column] = {}
    running_sums: list[RunningSum] = []
    feature_columns: list[Column] = []
    for feature in features:
        sum_columns = []
        for power, term in enumerate(_terms(feature)):
            name = f"_{feature.name}_{power}"
            terms[name] = term
            running_sums.append(RunningSum(feature.keys, name, alias=f"{name}_sum"))
            sum_columns.append(F.col(f"{name}_sum"))
        feature_columns.append(
            feature.output(_variance_from_sums(*sum_columns)).alias(
                f"{feature.name}_past"
            )
        )
    return add_features(prepared_df.withColumns(terms), running_sums, order_by).select(
        *df.columns, *feature_columns
    )


def _repeats(feature: DistinctCount) -> str:
    return f"_{feature.name}_repeats"


def _terms(feature: GroupFeature) -> list[Column]:
    """Return the terms to sum: ones for a count, plus the values for a mean, plus their squares for a variance."""
    if isinstance(feature, Count):
        return [F.lit(1)]
    is_not_null = F.isnotnull(feature.value)
    if isinstance(feature, DistinctCount):
        return [(is_not_null & (F.col(_repeats(feature)) == 0)).cast("int")]
    value = F.col(feature.value).cast("decimal(12, 0)")
    return [
        is_not_null.cast("int"),
        value,
        *([] if isinstance(feature, Mean) else [value * value]),
    ]


def _variance_from_sums(
    count: Column, total: Column | None = None, sum_squares: Column | None = None
) -> Column:
    if total is None:
        return count
    if sum_squares is None:
        return F.try_divide(total.cast("double"), count)
    return F.try_divide(
        (count * sum_squares - total * total).cast("double"),
        count.cast("double") * (count - 1),
    )
