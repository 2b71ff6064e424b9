"""Helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all input columns to shuffle exchanges."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", output.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_counts = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    counts = partition_counts.field("counts").to_pylist()
    return max(counts) / sum(counts)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows read by its Parquet scans. Requires AQE to be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = (scans.apply(i) for i in range(scans.size()))
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in leaves
        if "parquet" in leaf.nodeName()
    )
