"""Queries on the click tables: unions, previews, row ranges and dataset splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import seconds_between, seconds_within_day
from clickloom.operators.positions import RowOrder, head, with_position
from clickloom.plans.click_log import union_clicks, with_source, read_log
from clickloom.plans.matrix import feature_matrix
from clickloom.plans.splits import RowRange, DatasetSplits, holdout, split_name
from clickloom.queries.sql_parts import (
    HOLDOUT_CTE,
    LOG_CTE,
    SPLIT_MATRIX_CTE,
    WORKING_RANGE_CTE,
)
from clickloom.runtime.scratch import ScratchFolder
from clickloom.schema import ID_COLUMNS, LABEL
from clickloom.sources.tables import read_clicks, read_table

PREVIEW_ROWS = 100_000


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both click tables by column name and add calendar columns."""
    return read_log(spark, data_dir)


CALENDAR_LOG_SQL = f"WITH {LOG_CTE} SELECT * FROM log"


def head_rows(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `count` rows of each table in file order, numbered from 0, for previews or trial runs."""
    train_df, test_df = (
        with_source(with_position(head(clicks_df, count), "row_pos"), source).select(
            "source", "row_id", "row_pos", *ID_COLUMNS, "click_time"
        )
        for source, clicks_df in zip(("train", "test"), read_clicks(spark, data_dir))
    )
    return train_df.union(test_df)


FIRST_ROWS_SQL = f"""
WITH {LOG_CTE}
SELECT source, row_id, row_number() OVER (PARTITION BY source ORDER BY row_id) - 1 AS row_pos,
  ip, app, device, os, channel, click_time
FROM log QUALIFY row_pos < {PREVIEW_ROWS}
"""


def scan_row_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled clicks in the standard working range."""
    labelled_df = read_table(spark, data_dir, "train_clicks")
    order = RowOrder(labelled_df)
    return labelled_df.filter(order.between(*RowRange.working_range(order.size)))


WORKING_RANGE_SQL = f"WITH {WORKING_RANGE_CTE} SELECT * FROM working_range"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled click to the train or validation split."""
    labelled_df = read_table(spark, data_dir, "train_clicks")
    return labelled_df.select("row_id", LABEL, holdout(labelled_df).alias("split_name"))


HOLDOUT_SQL = (
    f"WITH {HOLDOUT_CTE} SELECT row_id, is_attributed, split_name FROM holdout"
)


def split_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature matrix as train, validation and test splits, then reload and summarize each.

    A fourth row, 'refit', summarizes the train and validation splits combined.
    """
    labelled_df, test_df = read_clicks(spark, data_dir)
    matrix_df = feature_matrix(union_clicks(labelled_df, test_df)).withColumn(
        "split_name", split_name(labelled_df)
    )
    splits = DatasetSplits.write(matrix_df, ScratchFolder(spark, "sets").child("sets"))

    def summarize_split(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("split_name"),
            F.count("*").alias("clicks"),
            F.when(F.lit(name != "test"), F.count_if(F.col(LABEL) == 1)).alias(
                "installs"
            ),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.zeroifnull(F.sum("ip_app_count")).alias("ip_app_count_total"),
        )

    return (
        summarize_split("train", splits.train)
        .union(summarize_split("valid", splits.valid))
        .union(summarize_split("test", splits.test))
        .union(summarize_split("refit", splits.labelled))
    )


SET_SUMMARY_SQL = f"""
WITH {SPLIT_MATRIX_CTE},
sets AS (
  SELECT split_name, row_id, is_attributed, ip_app_count FROM split_matrix
  UNION ALL SELECT 'refit', row_id, is_attributed, ip_app_count FROM split_matrix WHERE source = 'train'
)
SELECT split_name, count(row_id) AS clicks,
  CASE WHEN split_name <> 'test' THEN count(*) FILTER (is_attributed = 1) END AS installs,
  min(row_id) AS first_row_id, max(row_id) AS last_row_id,
  CAST(coalesce(sum(ip_app_count), 0) AS BIGINT) AS ip_app_count_total
FROM (VALUES ('train'), ('valid'), ('test'), ('refit')) names (split_name) LEFT JOIN sets USING (split_name)
GROUP BY split_name
"""


def install_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-to-install time of each converting click in seconds, both signed and modulo one day."""
    elapsed = seconds_between(F.col("click_time"), F.col("attributed_time"))
    installs_df = read_table(spark, data_dir, "train_clicks").filter(F.col(LABEL) == 1)
    return installs_df.select(
        "row_id",
        "app",
        "channel",
        elapsed.alias("elapsed_seconds"),
        seconds_within_day(elapsed).alias("within_day_seconds"),
    )


INSTALL_DELAY_SQL = """
SELECT row_id, app, channel, date_diff('second', click_time, attributed_time) AS elapsed_seconds,
  (elapsed_seconds % 86400 + 86400) % 86400 AS within_day_seconds
FROM train_clicks WHERE is_attributed = 1
"""
