"""SparkSession setup for command-line jobs, and accessors for the session configuration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

MIN_HOT_ROWS_KEY = "spark.clickloom.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

ROWS_PER_TASK_KEY = "spark.clickloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 300_000

SESSION_DEFAULTS = {
    # The feature matrix alone roughly fills Spark's default codegen cache. Evicted classes have to be
    # recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of an expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_spark_session(name: str) -> SparkSession:
    """Return a session for a job. Master, memory and partition counts come from spark-submit."""
    return SparkSession.builder.appName(name).config(map=SESSION_DEFAULTS).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_needed(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of tasks needed to sort `row_count` rows without spilling."""
    return math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )


def min_hot_rows(spark: SparkSession) -> int:
    """Return the hot-key threshold. Groups up to this size are never split, since one task is faster."""
    return int(spark.conf.get(MIN_HOT_ROWS_KEY, str(DEFAULT_MIN_HOT_ROWS)))


def broadcast_bytes(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark knows the table to be within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= broadcast_bytes(df.sparkSession)
