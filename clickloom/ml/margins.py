"""Track each row's margin (log-odds) across boosting rounds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from clickloom.ml.binning import Binning
from clickloom.ml.trees import Node, add_tree
from clickloom.runtime.scratch import ScratchFolder

TREES_PER_CHECKPOINT = 20

# Partition count and size both scale with the square root of the row count, up to the per-task row limit.
SINGLE_TASK_MAX_ROWS = 10_000
MOST_ROWS_PER_TASK = 2_000_000


class MarginTracker:
    """Holds binned rows, keyed by the unique hash `draw`, and updates their `margin` after each tree.

    MLlib samples and aggregates per partition, so partitioning and row order affect the trees. To keep
    them deterministic, rows are hash-partitioned and sorted by `draw`. The partition count depends only
    on the row count, not on the input partitioning or cluster size.

    Each update is cached. Every `TREES_PER_CHECKPOINT` trees it is also checkpointed to shared storage, so
    recovering from a lost executor reapplies at most that many trees to its partitions.
    """

    def __init__(self, df: DataFrame, row_count: int):
        self._tasks = math.ceil(
            max(
                math.sqrt(row_count / SINGLE_TASK_MAX_ROWS),
                row_count / MOST_ROWS_PER_TASK,
            )
        )
        self._scratch = ScratchFolder(df.sparkSession, "margins")
        self._trees = 0
        self.rows = _cache_and_truncate_plan(self._laid_out(df))

    def add(
        self, tree: Node, binning: Binning, agg_expr: Column | None
    ) -> float | None:
        """Add a tree's predictions to the margins and unpersist the previous DataFrame.

        If `agg_expr` is given, evaluate it on the updated rows in the same pass and return the result.
        """
        self._trees += 1
        previous_df = self.rows
        updated_df = add_tree(previous_df, tree, binning)
        if self._trees % TREES_PER_CHECKPOINT == 0:
            old_scratch, self._scratch = self._scratch, ScratchFolder(
                previous_df.sparkSession, "margins"
            )
            updated_df = self._laid_out(updated_df)
            old_scratch.remove()
        self.rows = _cache_and_truncate_plan(updated_df)
        result = self.compute(agg_expr)
        previous_df.unpersist()
        return result

    def compute(self, agg_expr: Column | None) -> float | None:
        """Materialize the cache and return the result of `agg_expr`, if given."""
        if agg_expr is not None:
            return self.rows.agg(agg_expr).first()[0]
        self.rows.write.format("noop").mode("append").save()
        return None

    def close(self) -> None:
        """Unpersist the DataFrame and delete the checkpoint."""
        self.rows.unpersist()
        self._scratch.remove()

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            self._scratch.keep(df)
            .repartition(self._tasks, "draw")
            .sortWithinPartitions("draw")
        )


def _cache_and_truncate_plan(df: DataFrame) -> DataFrame:
    """Truncate the DataFrame's logical plan to a single node and cache the result.

    The JVM RDD keeps its lineage, so lost partitions can still be recomputed. Without truncation, the planner
    would traverse all earlier rounds for each query, and planning would soon take longer than execution.
    """
    spark, jdf = df.sparkSession, df._jdf
    truncated_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(truncated_jdf, spark).persist()
