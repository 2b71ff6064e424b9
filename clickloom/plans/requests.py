"""Parse user-supplied feature requests into feature definitions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.features import (
    Count,
    DistinctCount,
    Feature,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    Variance,
)
from clickloom.schema import ID_COLUMNS

FEATURE_KINDS = {
    kind.kind: kind
    for kind in (
        Count,
        DistinctCount,
        Mean,
        Variance,
        RunningCount,
        NextGap,
        PreviousGap,
    )
}

# The label is excluded so that no request can cause target leakage.
ALLOWED_COLUMNS = (*ID_COLUMNS, "hour", "day", "minute", "second", "dayofweek")


class ValidatedRequests(NamedTuple):
    """The deduplicated requested features, and the `request_id` and `reason` of each skipped request."""

    features: list[Feature]
    skipped: DataFrame


def validate_requests(
    requests_df: DataFrame, allowed_columns: Sequence[str] = ALLOWED_COLUMNS
) -> ValidatedRequests:
    """Validate rows of (request_id, feature_kind, group_cols, counted). Names must match exactly."""
    kind = F.col("feature_kind")
    keys = F.col("group_cols")
    value = F.col("counted")
    needs_value = _null_safe_isin(
        kind, [name for name in FEATURE_KINDS if FEATURE_KINDS[name].names_value]
    )
    reason = (
        F.when(~_null_safe_isin(kind, list(FEATURE_KINDS)), "unknown kind")
        .when(F.zeroifnull(F.array_size(keys)) == 0, "no keys")
        .when(
            ~F.forall(keys, lambda key: _null_safe_isin(key, allowed_columns)),
            "unusable key",
        )
        .when(F.array_size(F.array_distinct(keys)) < F.array_size(keys), "repeated key")
        .when(
            needs_value & ~_null_safe_isin(value, allowed_columns),
            "missing or unusable value column",
        )
    )
    checked_df = requests_df.withColumn("reason", reason)
    valid_df = (
        checked_df.filter(F.isnull("reason"))
        .select(kind, keys, F.when(needs_value, value))
        .distinct()
    )
    features = [
        (
            FEATURE_KINDS[name](key_columns, value_column)
            if value_column
            else FEATURE_KINDS[name](key_columns)
        )
        for name, key_columns, value_column in valid_df.collect()
    ]
    skipped_df = checked_df.filter(F.isnotnull("reason")).select("request_id", "reason")
    return ValidatedRequests(
        sorted(features, key=lambda feature: feature.name), skipped_df
    )


def _null_safe_isin(value: Column, allowed: Sequence[str]) -> Column:
    return F.coalesce(value.isin(*allowed), F.lit(False))
