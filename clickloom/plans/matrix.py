"""Build the feature matrix: one row per click, with the model's predictors."""

from __future__ import annotations

import logging
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import calendar_parts
from clickloom.operators.features import (
    GroupFeature,
    SequenceFeature,
    required_columns,
    names,
    filter_by_kind,
)
from clickloom.operators.lookups import join_keyed_tables
from clickloom.operators.positions import RowOrder
from clickloom.plans.click_log import ROW_KEY, union_clicks, log_order, with_features
from clickloom.plans.feature_sets import ACTIVE, FeatureSet
from clickloom.plans.splits import RowRange
from clickloom.runtime.parallel import run_concurrently
from clickloom.schema import LABEL
from clickloom.store.feature_store import FeatureStore

logger = logging.getLogger(__name__)

CLICK_COLUMNS = (*ROW_KEY, "click_id", "ip", "click_time", LABEL)
WHOLE_DATA_SCOPE = "all"

AggregateScope = Literal["all", "range"]


def feature_matrix(log_df: DataFrame, feature_set: FeatureSet = ACTIVE) -> DataFrame:
    """Return the click columns followed by the predictors, in order. No feature depends on the label.

    Features use the whole log, including future clicks; see `add_past_features` for point-in-time values.
    """
    # Calendar columns that no feature requires are cheaper to derive afterwards than to shuffle.
    input_columns = required_columns(feature_set.features)
    deferred = {
        name: expr
        for name, expr in calendar_parts(F.col("click_time")).items()
        if name not in input_columns
    }
    features_df = with_features(
        log_df.drop(*deferred), feature_set.features
    ).withColumns(deferred)
    return features_df.select(*CLICK_COLUMNS, *feature_set.predictors.names)


class StoredMatrix(NamedTuple):
    """A feature matrix and the maximum value of each feature."""

    rows: DataFrame
    maxima: dict[str, float | None]


class LogSlice:
    """A range of the labelled clicks, followed by all unlabelled clicks.

    `row_offset` is the position at which `labelled_df` starts, if rows before the range were not read.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        unlabelled_df: DataFrame,
        row_range: RowRange = RowRange(),
        row_offset: int = 0,
    ):
        order = RowOrder(labelled_df)
        self.labelled = labelled_df.filter(
            order.between(row_range.skip - row_offset, row_range.take)
        )
        self.log = union_clicks(self.labelled, unlabelled_df)
        self.scope = row_range.scope(row_offset + order.size)
        self._whole_log = union_clicks(labelled_df, unlabelled_df)

    def stored_matrix(
        self,
        store_dir: str,
        aggregates: AggregateScope = "all",
        feature_set: FeatureSet = ACTIVE,
    ) -> StoredMatrix:
        """Build the slice's feature matrix, using a feature store that later runs can reuse.

        Sequence features are computed over the slice and stored under its scope. If `aggregates` is
        'all', group features are computed over both full tables and shared by all ranges. If it is
        'range', they are also limited to the slice.
        """
        if aggregates not in ("all", "range"):
            raise ValueError(f"aggregates must be 'all' or 'range', not {aggregates!r}")
        spark = self.log.sparkSession
        store = FeatureStore(spark, store_dir, ROW_KEY)
        scope_df, scope = (
            (self._whole_log, WHOLE_DATA_SCOPE)
            if aggregates == "all"
            else (self.log, self.scope)
        )
        sequence_features = filter_by_kind(feature_set.features, SequenceFeature)
        sequence_result, group_result = run_concurrently(
            spark,
            [
                lambda: store.ensure(
                    self.log, sequence_features, self.scope, log_order(self.log)
                ),
                lambda: store.ensure(
                    scope_df, filter_by_kind(feature_set.features, GroupFeature), scope
                ),
            ],
        )
        logger.info(
            "features reused: %s", names(sequence_result.reused + group_result.reused)
        )
        matrix_df = join_keyed_tables(
            self.log, sequence_result.tables + group_result.tables
        )
        columns = [*CLICK_COLUMNS, *feature_set.predictors.names]
        return StoredMatrix(
            matrix_df.select(columns), sequence_result.maxima | group_result.maxima
        )
