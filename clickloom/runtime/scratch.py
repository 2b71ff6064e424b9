"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss, and gives Spark accurate size statistics
to compare with its broadcast threshold.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickloom.runtime.files import ManagedFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="clickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


class ScratchFolder(ManagedFolder):
    """A temporary directory on shared storage, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession, purpose: str = "table"):
        super().__init__(spark, shared_folder(spark), f"clickloom-{purpose}")
        self._spark = spark
        self.remove_at_exit()

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write `rows` to this directory as Parquet and read them back. `options` are passed to the writer."""
        path = self.child(uuid.uuid4().hex)
        rows.write.options(**options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary table that is retained until the application exits."""
    return ScratchFolder(rows.sparkSession).keep(rows)
