"""Ingest CSV click files as they arrive in a landing directory."""

from __future__ import annotations

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.runtime.parallel import run_concurrently
from clickloom.runtime.scratch import ScratchFolder
from clickloom.schema import LABEL
from clickloom.sources.deliveries import parse_delivery
from clickloom.sources.text_files import TextFiles, is_hidden, name_of
from clickloom.store.incremental import IncrementalTables
from clickloom.streaming.job import StreamJob, file_stream

FILES_PER_BATCH = 10_000
SWEEP_INTERVAL_SECONDS = 60
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_files(spark: SparkSession, input_dir: str, line_end: str = "\n") -> DataFrame:
    """Stream the `path` of each new file in `input_dir`. Files must be complete when they appear.

    The column metadata passes the directory and line separator to the job.
    """
    reader = (
        file_stream(spark)
        .format("binaryFile")
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
    )
    path = F.col("path").alias(
        "path", metadata={"folder": input_dir, "line_end": line_end}
    )
    return reader.schema(_FILE_SCHEMA).load(input_dir).select(path)


class ClickIngest(StreamJob):
    """Appends each file's valid lines to a typed table and its rejects to a quarantine table, exactly once.

    Spark's file source ignores names that start with `_` or `.`. The job scans for these hidden files
    at startup, after each micro-batch and periodically in `follow`, and loads each as a separate batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = IncrementalTables(spark, self.tables_dir)
        self._watched: dict[str, str] = {}
        self._writing = Lock()

    def prepare(self, stream: DataFrame) -> DataFrame:
        self._watched = stream.schema["path"].metadata
        self._sweep()
        return stream

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        self._load(
            [path for (path,) in batch.collect() if not is_hidden(path)], batch_label
        )
        self._sweep()

    def follow(self, stream: DataFrame, trigger_interval: str) -> None:
        query = self.start(stream, processingTime=trigger_interval)
        while not query.awaitTermination(SWEEP_INTERVAL_SECONDS):
            self._sweep()

    def _sweep(self) -> None:
        for path in TextFiles.hidden_in(self.spark, self._watched["folder"]).paths:
            self._load([path], f"file-{name_of(path)}")

    def _load(self, paths: list[str], batch_label: str) -> None:
        with self._writing:
            if self.tables.has(batch_label):
                return
            with ScratchFolder(self.spark, "ingest") as scratch, self.tables.batch(
                batch_label
            ) as pending:
                parsed = parse_delivery(
                    TextFiles(self.spark, paths, self._watched["line_end"]), scratch
                )
                outputs = zip(["clicks", "quarantine", "files"], parsed)
                run_concurrently(
                    self.spark, [partial(pending.write, *output) for output in outputs]
                )

    def clicks(self) -> DataFrame:
        """Return the valid clicks ingested so far."""
        return self.tables.read("clicks")

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far, with their rejection reasons."""
        return self.tables.read("quarantine")

    def file_report(self) -> DataFrame:
        """Return valid line, rejected line and install counts per file, including header-only files."""
        valid_counts = (
            self.clicks()
            .groupBy("file_name")
            .agg(F.count("*").alias("good_lines"), F.sum(LABEL).alias("installs"))
        )
        reject_counts = (
            self.quarantine().groupBy("file_name").agg(F.count("*").alias("bad_lines"))
        )
        report = (
            self.tables.read("files")
            .join(valid_counts, "file_name", "left")
            .join(reject_counts, "file_name", "left")
        )
        return report.select("file_name", "good_lines", "bad_lines", "installs").fillna(
            0
        )
