"""Streaming sequence features. Micro-batches must arrive in `row_id` order; rows within one need not.

Each group's state is a row in a stored table rather than in a per-group state function. Each batch is
therefore an ordinary DataFrame, and hot keys are split by the usual skew handling. An out-of-order
batch fails the job without committing any of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.keys import all_not_null
from clickloom.operators.features import NextGap, NextValue, PreviousGap, RunningCount
from clickloom.operators.grouped import add_features
from clickloom.runtime.parallel import run_concurrently
from clickloom.runtime.scratch import ScratchFolder
from clickloom.store.incremental import IncrementalTables
from clickloom.store.sequence_store import SequenceStore
from clickloom.streaming.job import StreamJob


class RunningFeatures(StreamJob):
    """Computes backward-looking features for each row in the micro-batch in which it arrives."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        features: Sequence[RunningCount | PreviousGap],
    ):
        super().__init__(spark, root)
        self._columns = sorted(
            {"row_id", *(column for feature in features for column in feature.columns)}
        )
        self._store = SequenceStore(spark, self.tables_dir, features)
        self.tables = self._store.tables

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(self._columns)

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        with ScratchFolder(self.spark, "batch") as scratch:
            df = scratch.keep(batch)
            self._store.append(df, batch_label, **self.require_in_order(df))

    def read(self) -> DataFrame:
        """Return the features of all rows processed so far, keyed by `row_id`."""
        return self._store.read().drop("source")


class ClosedGaps(StreamJob):
    """Emits the time gap from each row to the next in its group exactly once, when that next row arrives.

    Until then the row stays in a state table that holds one row per group and has no timeout.
    """

    def __init__(self, spark: SparkSession, root: str, gap: NextGap):
        super().__init__(spark, root)
        self._gap = gap
        self.tables = IncrementalTables(
            spark, self.tables_dir, {"waiting": gap.keys}, repr(gap)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null(self._gap.keys)).select(
            "row_id", *self._gap.columns
        )

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        next_row_id = NextValue(self._gap.keys, "row_id", alias="next_row_id")
        with ScratchFolder(self.spark, "batch") as scratch, self.tables.batch(
            batch_label
        ) as pending:
            df = scratch.keep(batch)
            pending.commit.notes.update(self.require_in_order(df))
            if not self.tables.is_new():
                df = df.unionByName(
                    scratch.keep(self.tables.read("waiting", matching=df))
                )
            enriched = scratch.keep(add_features(df, [next_row_id, self._gap]))
            has_next = F.isnotnull(next_row_id.name)
            gaps = enriched.filter(has_next).select(
                "row_id", next_row_id.name, self._gap.name
            )
            new_state = enriched.filter(~has_next).select(df.columns)
            run_concurrently(
                self.spark,
                [
                    lambda: pending.write("gaps", gaps),
                    lambda: pending.write("waiting", new_state),
                ],
            )

    def read(self) -> DataFrame:
        """Return the gaps emitted so far, with their `row_id` and `next_row_id`."""
        return self.tables.read("gaps")
