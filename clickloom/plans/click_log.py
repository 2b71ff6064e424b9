"""The click log: labelled clicks followed by unlabelled clicks, each in file order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import calendar_parts
from clickloom.operators.features import (
    Feature,
    SequenceFeature,
    required_columns,
    names,
    filter_by_kind,
)
from clickloom.operators.grouped import add_features
from clickloom.sources.tables import read_clicks

# `row_id` is only unique within its source table, so identifying a click requires a composite key.
ROW_KEY = ("source", "row_id")

BIGINT_LIMIT = 2**63


def with_calendar(clicks_df: DataFrame) -> DataFrame:
    """Add hour, day, minute, second and dayofweek columns derived from the click time."""
    return clicks_df.withColumns(calendar_parts(F.col("click_time")))


def with_source(clicks_df: DataFrame, source: str) -> DataFrame:
    """Add a `source` column: 'train' (labelled) or 'test' (unlabelled)."""
    return clicks_df.select(F.lit(source).alias("source"), "*")


def is_labelled() -> Column:
    """Return a predicate matching the labelled clicks in a log."""
    return F.col("source") == "train"


def union_clicks(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Union both tables into one log and add calendar columns. Missing columns are filled with null."""
    train_df = with_source(labelled_df, "train")
    test_df = with_source(unlabelled_df, "test")
    return with_calendar(
        train_df.unionByName(test_df, allowMissingColumns=True).drop("attributed_time")
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both click tables in `data_dir` as a single log."""
    return union_clicks(*read_clicks(spark, data_dir))


def log_order(log_df: DataFrame) -> list[Column]:
    """Return the sort keys for the log.

    Where possible, unlabelled row ids are offset past the labelled ones to form a single numeric
    key, which sorts faster than a composite key.
    """
    row_id = F.col("row_id")
    train_id = F.when(is_labelled(), row_id)
    test_id = F.when(~is_labelled(), row_id)
    max_train_id, min_test_id, max_test_id = log_df.agg(
        F.max(train_id), F.min(test_id), F.max(test_id)
    ).first()
    if max_train_id is None or min_test_id is None or max_train_id < min_test_id:
        return [row_id]
    offset = max_train_id + 1 - min_test_id
    if max(offset, max_test_id + offset) >= BIGINT_LIMIT:
        return [~is_labelled(), row_id]
    return [F.when(is_labelled(), row_id).otherwise(row_id + offset)]


def with_features(log_df: DataFrame, features: Iterable[Feature]) -> DataFrame:
    """Add features computed over the whole log. Sequence features use arrival order, not click time."""
    features = list(features)
    if not filter_by_kind(features, SequenceFeature):
        return add_features(log_df, features)
    return add_features(log_df, features, log_order(log_df))


def select_features(
    log_df: DataFrame, features: Sequence[Feature], *extra_columns: str
) -> DataFrame:
    """Return each click's key, `extra_columns` and features. Unused columns are pruned before the shuffle."""
    pruned_df = log_df.select(required_columns(features, [*ROW_KEY, *extra_columns]))
    return with_features(pruned_df, features).select(
        *ROW_KEY, *extra_columns, *names(features)
    )
