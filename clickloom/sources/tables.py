"""Schemas and readers for the tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.runtime import files
from clickloom.schema import COLUMN_TYPES, ID_COLUMNS, LABEL


def _click_schema(*columns: str) -> str:
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


SCHEMAS = {
    "train_clicks": _click_schema(
        "row_id", *ID_COLUMNS, "click_time", "attributed_time", LABEL
    ),
    "test_clicks": _click_schema("click_id", "row_id", *ID_COLUMNS, "click_time"),
    "score_template": f"click_id bigint, {LABEL} double",
    "click_file_lines": "file_name string, line_no bigint, line_text string",
    "feature_requests": (
        "request_id bigint, feature_kind string, group_cols array<string>, counted string"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`. It may be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def read_clicks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled (train) and unlabelled (test) clicks."""
    return read_table(spark, data_dir, "train_clicks"), read_table(
        spark, data_dir, "test_clicks"
    )
