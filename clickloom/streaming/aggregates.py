"""Streaming group aggregates, held in Spark's state store and upserted into a stored table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.keys import all_not_null
from clickloom.operators.features import DistinctCount, GroupFeature, filter_by_kind
from clickloom.operators.key_sets import group_by_key_set
from clickloom.operators.lookups import build_aggregate_tables
from clickloom.store.incremental import IncrementalTables
from clickloom.streaming.job import StreamJob


class LiveAggregates(StreamJob):
    """Maintains features with the same grouping keys: either distinct counts, or counts, means and variances.

    Rows may arrive in any order. There is no watermark, so late data is never dropped and state
    grows with the number of groups. Each micro-batch writes only the groups it changed.
    `derived_columns` defines columns that the features need but the stream lacks.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        features: Sequence[GroupFeature],
        derived_columns: Mapping[str, Column] | None = None,
    ):
        super().__init__(spark, root)
        if len(group_by_key_set(features)) != 1 or 0 < len(
            filter_by_kind(features, DistinctCount)
        ) < len(features):
            raise ValueError(
                "features must share their keys, and be all distinct counts or none"
            )
        self._features = features
        self._derived = dict(derived_columns or {})
        self._keys = features[0].keys
        self.tables = IncrementalTables(
            spark, self.tables_dir, {"groups": self._keys}, repr(list(features))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        stream = stream.withColumns(self._derived)
        if filter_by_kind(self._features, DistinctCount):
            return self._distinct_counts(stream)
        return build_aggregate_tables(stream, self._features)[0].rows

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        with self.tables.batch(batch_label) as pending:
            pending.write("groups", batch)

    def read(self) -> DataFrame:
        """Return the current feature values, one row per group."""
        return self.tables.read("groups")

    def _distinct_counts(self, stream: DataFrame) -> DataFrame:
        """Deduplicate, then count. Each distinct value has its own state row, so no state row grows."""
        value_columns = [feature.value for feature in self._features]
        value_structs = [
            F.struct(
                *(
                    F.when(F.lit(index == active_index), F.col(column)).alias(
                        f"seen_{index}"
                    )
                    for index, column in enumerate(value_columns)
                )
            )
            for active_index in range(len(value_columns))
        ]
        counts = (
            F.count(f"seen_{index}").alias(feature.name)
            for index, feature in enumerate(self._features)
        )
        return (
            stream.filter(all_not_null(self._keys))
            .select(*self._keys, F.inline(F.array(*value_structs)))
            .dropDuplicates()
            .groupBy(*self._keys)
            .agg(*counts)
        )
