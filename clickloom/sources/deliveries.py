"""Validate and load external click files, which may have differing headers and malformed lines.

A file's first line is its header, and later empty lines are skipped. Fields are split on every
comma, without quoting or trimming. Each column maps to the first header field with its name.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import fields
from clickloom.functions.keys import all_not_null
from clickloom.operators.reshape import with_pushdown_barrier
from clickloom.runtime.outputs import JobOutputs
from clickloom.runtime.parallel import run_concurrently
from clickloom.runtime.scratch import ScratchFolder, materialize
from clickloom.schema import ID_COLUMNS, LABEL, LABELLED_COLUMNS
from clickloom.sources import file_order
from clickloom.sources.file_order import BLOCK, SERIAL
from clickloom.sources.lines import extract_headers
from clickloom.sources.text_files import TextFiles, name_of

# The unsigned type that each input id must fit.
ID_TYPES = {column: "uint32" if column == "ip" else "uint16" for column in ID_COLUMNS}

REJECT_COLUMNS = ("file_name", "line_no", "reason", "line_text")


class ParsedDelivery(NamedTuple):
    """A delivery's valid lines as typed clicks, its rejected lines with reasons, and its file names."""

    clicks: DataFrame
    rejects: DataFrame
    file_names: DataFrame


def ingest(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    quarantine_path: str,
    line_end: str = "\n",
) -> DataFrame:
    """Load a directory into a new typed table and a new quarantine table, and return the typed table.

    `row_id` numbers the valid lines from 0, ordered by file name and line number. The outputs are
    published only once both are complete, so an interrupted job can safely be rerun.
    """
    outputs = JobOutputs(spark, table_path, quarantine_path)
    if not outputs.finish_stopped_run():
        with outputs.drafts() as (table_staging, quarantine_staging), ScratchFolder(
            spark, "ingest"
        ) as scratch:
            parsed = _parse_files(TextFiles.at(spark, input_dir, line_end), scratch)

            def write_clicks() -> None:
                valid = parsed.filter(F.isnull("reason")).withColumn(
                    SERIAL, F.col("good_serial")
                )
                clicks = file_order.with_row_number(
                    valid, file_order.block_offsets(valid, scratch), "row_id"
                )
                clicks.select("row_id", "file_name", *LABELLED_COLUMNS).write.parquet(
                    table_staging
                )

            def write_rejects() -> None:
                _select_rejects(_with_line_numbers(parsed, scratch)).write.parquet(
                    quarantine_staging
                )

            run_concurrently(spark, [write_clicks, write_rejects])
    return spark.read.parquet(table_path)


def parse_delivery(delivery: TextFiles, scratch: ScratchFolder) -> ParsedDelivery:
    """Parse the files once and split the result into valid and rejected lines.

    Both DataFrames include `file_name` and `line_no`, and are readable until `scratch` is deleted.
    """
    numbered = _with_line_numbers(_parse_files(delivery, scratch), scratch)
    return ParsedDelivery(
        numbered.filter(F.isnull("reason")).select(
            "file_name", "line_no", *LABELLED_COLUMNS
        ),
        _select_rejects(numbered),
        _create_string_df(
            delivery.spark, file_name=[name_of(path) for path in delivery.paths]
        ),
    )


def _parse_files(delivery: TextFiles, scratch: ScratchFolder) -> DataFrame:
    """Parse every line into typed columns or a rejection reason, in a single pass over the text.

    Header lines always fail validation, since their fields are column names.
    """
    headers = delivery.headers()
    layouts = _parse_header_layouts(
        _create_string_df(
            delivery.spark, file_name=list(headers), header=list(headers.values())
        )
    )
    lines = file_order.with_serial(delivery.lines(scratch))
    parsed = _parse(lines.join(file_order.sized(layouts), "file_name"))
    if len(headers) > file_order.MAX_BROADCAST_BLOCKS:
        # This many layouts require a shuffle join, so restore each block's partitioning and row order.
        parsed = parsed.repartition("file_name", BLOCK).sortWithinPartitions(SERIAL)
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    valid_serial = file_order.serial_where(F.isnull("reason")).alias("good_serial")
    return scratch.keep(
        parsed.select(
            "file_name",
            BLOCK,
            SERIAL,
            valid_serial,
            "reason",
            rejected_text,
            *LABELLED_COLUMNS,
        )
    )


def _create_string_df(spark: SparkSession, **columns: list[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def _with_line_numbers(parsed: DataFrame, scratch: ScratchFolder) -> DataFrame:
    offsets = file_order.block_offsets(parsed, scratch, per_file=True)
    return file_order.with_row_number(parsed, offsets, "line_no", first=1)


def _select_rejects(numbered: DataFrame) -> DataFrame:
    return numbered.filter((F.col("line_no") > 1) & (F.col("line_text") != "")).select(
        *REJECT_COLUMNS
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid rows of a (file_name, line_no, line_text) table, with a rejection reason.

    The reason is the first failed check: 'header' (a required column is missing), 'field_count', or
    the name of the column with an invalid value.
    """
    layouts = materialize(_parse_header_layouts(extract_headers(lines, "line_no")))
    return (
        _parse(_join_headers(lines, layouts))
        .filter(F.isnotnull("reason"))
        .select(*REJECT_COLUMNS)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, for each file in `lines`.

    Lines whose field count differs from the header's are ignored. A single nonconforming value
    widens the type, so the result reveals schema drift in a supplier's files.
    """
    headers = materialize(
        extract_headers(lines, "line_no").withColumn("header", _split("header"))
    )
    value = F.col("value")
    type_counts = (
        _join_headers(lines, headers)
        .filter(F.size(_split("line_text")) == F.size("header"))
        .select(
            "file_name",
            F.posexplode(_split("line_text")).alias("column_index", "value"),
        )
        .filter(value != "")
        .withColumn(
            "fits",
            F.when(fields.is_integer(value), "integer")
            .when(fields.parse_time(value).isNotNull(), "time")
            .when(fields.is_decimal(value), "decimal")
            .otherwise("text"),
        )
        .groupBy("file_name", "column_index", "fits")
        .count()
    )
    value_type = F.col("fits")
    inferred_types = type_counts.groupBy("file_name", "column_index").agg(
        F.when(F.every(value_type == "integer"), "integer")
        .when(F.every(value_type.isin("integer", "decimal")), "decimal")
        .when(F.every(value_type == "time"), "time")
        .otherwise("text")
        .alias("inferred_type"),
        F.sum("count").alias("filled"),
    )
    columns = headers.select(
        "file_name", F.posexplode("header").alias("column_index", "column_name")
    )
    return columns.join(inferred_types, ["file_name", "column_index"], "left").fillna(
        {"inferred_type": "empty", "filled": 0}
    )


def _split(column: str) -> Column:
    return F.split(column, ",", -1)


def _join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each data line to its file's row in the materialized `headers` table.

    Spark broadcasts that table if it is small enough. Otherwise both sides are plain scans, so AQE
    can split the skewed partition of a very large file.
    """
    is_data_line = (F.col("line_no") > F.col("header_at")) & (F.col("line_text") != "")
    return lines.join(headers, "file_name").filter(is_data_line)


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Parse each header into its field count and the 1-based position of each required column."""
    column_names = _split("header")
    positions = (
        F.nullifzero(F.array_position(column_names, column).cast("int")).alias(
            f"{column}_at"
        )
        for column in LABELLED_COLUMNS
    )
    return headers.select("*", F.size(column_names).alias("width"), *positions).drop(
        "header"
    )


def _parse(lines: DataFrame) -> DataFrame:
    """Add the typed click columns and the rejection `reason` to lines joined to their header layout."""
    raw_columns = [
        F.try_element_at("fields", f"{name}_at").alias(f"{name}_text")
        for name in LABELLED_COLUMNS
    ]
    raw_values = {name: F.col(f"{name}_text") for name in LABELLED_COLUMNS}
    typed_columns = [
        fields.parse_unsigned(raw_values[name], ID_TYPES[name]).alias(name)
        for name in ID_COLUMNS
    ]
    typed_columns.append(
        fields.parse_time(raw_values["click_time"]).alias("click_time")
    )
    typed_columns.append(fields.parse_label(raw_values[LABEL]).alias(LABEL))

    has_all_columns = all_not_null(f"{name}_at" for name in LABELLED_COLUMNS)
    reason = F.when(~has_all_columns, "header").when(
        F.size("fields") != F.col("width"), "field_count"
    )
    for name in LABELLED_COLUMNS:
        reason = reason.when(
            (
                F.isnull(name) & (raw_values[name] != "")
                if name in ID_COLUMNS
                else F.isnull(name)
            ),
            name,
        )

    split_lines = with_pushdown_barrier(lines, [_split("line_text").alias("fields")])
    return with_pushdown_barrier(
        split_lines.select("*", *raw_columns), typed_columns
    ).withColumn("reason", reason)
