"""Read files as raw lines, preserving line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.runtime.scratch import ScratchFolder
from clickloom.sources import file_order
from clickloom.sources.file_order import BLOCK, SERIAL
from clickloom.sources.text_files import TextFiles


def extract_headers(lines: DataFrame, order_column: str) -> DataFrame:
    """Return each file's first line as `header`, and that line's `order_column` value as `header_at`."""
    return lines.groupBy("file_name").agg(
        F.min_by("line_text", order_column).alias("header"),
        F.min(order_column).alias("header_at"),
    )


class DataLines:
    """The non-empty, non-header lines of a directory's files, numbered from 0 as `row_pos`.

    Files are sorted bytewise by name. The numbering does not depend on Spark's input splits.
    """

    def __init__(self, spark: SparkSession, folder: str, line_end: str = "\n"):
        scratch = ScratchFolder(spark, "lines")
        raw_lines = scratch.keep(
            file_order.with_serial(TextFiles.at(spark, folder, line_end).lines(scratch))
        )
        headers = (
            raw_lines.filter(F.col(BLOCK) == 0)
            .groupBy("file_name")
            .agg(F.min(SERIAL).alias(SERIAL))
        )
        self._lines = raw_lines.filter(F.col("line_text") != "").join(
            scratch.keep(headers.select(SERIAL)), SERIAL, "anti"
        )
        self._offsets = file_order.block_offsets(self._lines, scratch)
        self.size = self._offsets.agg(F.sum("block_rows")).first()[0] or 0

    def between(self, start: int = 0, limit: int | None = None) -> DataFrame:
        """Return `limit` lines (default: all) from position `start`. Only overlapping blocks are shuffled."""
        stop = self.size if limit is None else start + limit
        offsets = file_order.overlapping(self._offsets, start, stop)
        lines = file_order.close_gaps(
            self._lines.join(offsets, ["file_name", BLOCK], "semi")
        )
        return (
            file_order.with_row_number(lines, offsets, "row_pos")
            .filter((F.col("row_pos") >= start) & (F.col("row_pos") < stop))
            .select("row_pos", "file_name", "line_text")
        )
