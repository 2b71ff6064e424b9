"""Per-click features computed over the full click log."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.numbers import cast_with_wraparound
from clickloom.operators.features import (
    Count,
    DistinctCount,
    Feature,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    Variance,
    names,
)
from clickloom.operators.grouped import add_features
from clickloom.operators.lookups import build_aggregate_tables, join_keyed_tables
from clickloom.operators.past_only import add_past_features
from clickloom.operators.reshape import feature_name, melt
from clickloom.plans import feature_sets
from clickloom.plans.click_log import (
    ROW_KEY,
    union_clicks,
    log_order,
    select_features,
    read_log,
)
from clickloom.plans.matrix import feature_matrix
from clickloom.plans.requests import validate_requests
from clickloom.plans.splits import split_name
from clickloom.queries.sql_parts import (
    HOLDOUT_CTE,
    LOG_CTE,
    LOG_ORDER,
    MATRIX_CTE,
    feature_columns_sql,
    keys_not_null_sql,
)
from clickloom.schema import LABEL
from clickloom.sources.tables import read_clicks, read_table

logger = logging.getLogger(__name__)

HANDSET_KEYS = ("ip", "os", "device")


def _per_click_features(
    spark: SparkSession, data_dir: str, features: Sequence[Feature]
) -> DataFrame:
    return select_features(read_log(spark, data_dir), features)


def _per_click_sql(features: Sequence[Feature]) -> str:
    return f"WITH {LOG_CTE} SELECT source, row_id, {feature_columns_sql(features)} FROM log"


def click_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: one row per click with its 24 grouped features, IDs and date/time parts."""
    return feature_matrix(read_log(spark, data_dir))


FEATURE_MATRIX_SQL = f"WITH {MATRIX_CTE} SELECT * FROM matrix"


def next_click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds to the next click for five key sets. The last click of a burst converts most often."""
    return _per_click_features(spark, data_dir, feature_sets.NEXT_GAPS)


NEXT_GAPS_SQL = _per_click_sql(feature_sets.NEXT_GAPS)


def prev_click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds since the previous click for the same five key sets as `next_click_gap`."""
    return _per_click_features(spark, data_dir, feature_sets.PREVIOUS_GAPS)


PREVIOUS_GAPS_SQL = _per_click_sql(feature_sets.PREVIOUS_GAPS)


def device_next_click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds to the next click per device model. The key is skewed: one model has most clicks."""
    return _per_click_features(spark, data_dir, feature_sets.DEVICE_GAPS)


DEVICE_GAPS_SQL = _per_click_sql(feature_sets.DEVICE_GAPS)


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click, count the earlier clicks from the same IP and from the same handset."""
    return _per_click_features(spark, data_dir, feature_sets.RUNNING_COUNTS)


RUNNING_COUNTS_SQL = _per_click_sql(feature_sets.RUNNING_COUNTS)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each click's group size for seven key sets."""
    return _per_click_features(spark, data_dir, feature_sets.COUNTS)


GROUP_COUNTS_SQL = _per_click_sql(feature_sets.COUNTS)


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct channels, apps, operating systems, devices or hours in each click's groups."""
    return _per_click_features(spark, data_dir, feature_sets.DISTINCT_COUNTS)


GROUP_DISTINCT_COUNTS_SQL = _per_click_sql(feature_sets.DISTINCT_COUNTS)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean click hour or day in each click's groups."""
    return _per_click_features(spark, data_dir, feature_sets.MEANS)


GROUP_MEANS_SQL = _per_click_sql(feature_sets.MEANS)


def group_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of the click hour or day in each click's groups."""
    return _per_click_features(spark, data_dir, feature_sets.VARIANCES)


GROUP_VARIANCES_SQL = _per_click_sql(feature_sets.VARIANCES)


def elapsed_click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-handset click gaps in seconds, in arrival and event-time order, without 24-hour wraparound."""
    log = read_log(spark, data_dir)
    arrival_order = log_order(log)
    result, columns = log, []
    for suffix, order_by in {
        "elapsed": arrival_order,
        "by_time": ["click_time", *arrival_order],
    }.items():
        gaps = [
            NextGap(HANDSET_KEYS, wrap_day=False, alias=f"next_{suffix}"),
            PreviousGap(HANDSET_KEYS, wrap_day=False, alias=f"prev_{suffix}"),
        ]
        result = add_features(result, gaps, order_by, plain_rows=log)
        columns += names(gaps)
    return result.select(*ROW_KEY, *columns)


ELAPSED_GAPS_SQL = f"""
WITH {LOG_CTE},
gaps AS (
  SELECT source, row_id,
    date_diff('second', click_time, lead(click_time) OVER arrival) AS next_elapsed,
    date_diff('second', lag(click_time) OVER arrival, click_time) AS prev_elapsed,
    date_diff('second', click_time, lead(click_time) OVER by_time) AS next_by_time,
    date_diff('second', lag(click_time) OVER by_time, click_time) AS prev_by_time
  FROM log WHERE {keys_not_null_sql(HANDSET_KEYS)}
  WINDOW arrival AS (PARTITION BY ip, os, device ORDER BY {LOG_ORDER}),
    by_time AS (PARTITION BY ip, os, device ORDER BY click_time, {LOG_ORDER})
)
SELECT * FROM (SELECT source, row_id FROM log) LEFT JOIN gaps USING (source, row_id)
"""

NARROWED_FEATURES = (
    RunningCount(("ip",), "os"),
    Count(("ip", "app")),
    Variance(("ip", "app", "os"), "hour"),
)


def narrow_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the device ID and three features, flagging clicks where an integer value wraps around."""
    cumcount_col, count_col, variance_col = names(NARROWED_FEATURES)
    bit_widths = {"device": 8, cumcount_col: 16, count_col: 32}
    downcast_cols = {
        name: cast_with_wraparound(F.col(name), f"uint{bit_widths[name]}")
        for name in bit_widths
    }
    has_overflow = F.greatest(
        *(~value.eqNullSafe(F.col(name)) for name, value in downcast_cols.items())
    )
    return select_features(
        read_log(spark, data_dir), NARROWED_FEATURES, "device"
    ).select(
        *ROW_KEY,
        *(
            value.alias(f"{name}_u{bit_widths[name]}")
            for name, value in downcast_cols.items()
        ),
        cast_with_wraparound(F.col(variance_col), "float").alias(f"{variance_col}_f32"),
        has_overflow.alias("wrapped"),
    )


NARROW_TYPES_SQL = f"""
WITH {LOG_CTE},
wide AS (SELECT source, row_id, device, {feature_columns_sql(NARROWED_FEATURES)} FROM log)
SELECT source, row_id, (device % 256 + 256) % 256 AS device_u8,
  CAST(ip_by_os_cumcount % 65536 AS INT) AS ip_by_os_cumcount_u16,
  ip_app_count % 4294967296 AS ip_app_count_u32,
  CAST(ip_app_os_by_hour_var AS FLOAT) AS ip_app_os_by_hour_var_f32,
  coalesce(device NOT BETWEEN 0 AND 255 OR ip_by_os_cumcount > 65535 OR ip_app_count > 4294967295,
    false) AS wrapped
FROM wide
"""


def past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time counts, a distinct count and a variance as of each click's arrival."""
    features = [
        Count(("ip", "app")),
        Count(("app", "channel")),
        DistinctCount(("ip",), "channel"),
        Variance(("ip", "app", "os"), "hour"),
    ]
    log = read_log(spark, data_dir).select(
        *ROW_KEY, "ip", "app", "os", "channel", "hour"
    )
    features_df = add_past_features(log, features, log_order(log))
    return features_df.select(*ROW_KEY, *(f"{name}_past" for name in names(features)))


PAST_ONLY_SQL = f"""
WITH {LOG_CTE}
SELECT source, row_id,
  CASE WHEN {keys_not_null_sql(["ip", "app"])}
    THEN count(*) OVER (PARTITION BY ip, app ORDER BY {LOG_ORDER}) END AS ip_app_count_past,
  CASE WHEN {keys_not_null_sql(["app", "channel"])}
    THEN count(*) OVER (PARTITION BY app, channel ORDER BY {LOG_ORDER}) END AS app_channel_count_past,
  CASE WHEN ip IS NOT NULL THEN count(DISTINCT channel) OVER (PARTITION BY ip ORDER BY {LOG_ORDER})
    END AS ip_by_channel_countuniq_past,
  CASE WHEN {keys_not_null_sql(["ip", "app", "os"])}
    THEN var_samp(hour) OVER (PARTITION BY ip, app, os ORDER BY {LOG_ORDER})
    END AS ip_app_os_by_hour_var_past
FROM log
"""

RATE_KEY_SETS = (("ip",), ("app",), ("ip", "app"), ("app", "channel"))


def install_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode validation and test clicks with group install rates from the training split only."""
    labelled, unlabelled = read_clicks(spark, data_dir)
    log = union_clicks(labelled, unlabelled).withColumn(
        "split_name", split_name(labelled)
    )
    rates = [Mean(keys, LABEL) for keys in RATE_KEY_SETS]
    is_training = F.col("split_name") == "train"
    encoded_df = join_keyed_tables(
        log.filter(~is_training), build_aggregate_tables(log.filter(is_training), rates)
    )
    return encoded_df.select("split_name", "row_id", *names(rates))


INSTALL_RATES_SQL = f"""
WITH {HOLDOUT_CTE},
training AS (SELECT * FROM holdout WHERE split_name = 'train'),
later AS (
  SELECT split_name, row_id, ip, app, channel FROM holdout WHERE split_name = 'valid'
  UNION ALL SELECT 'test', row_id, ip, app, channel FROM test_clicks
)
SELECT split_name, row_id,
  (SELECT avg(is_attributed) FROM training WHERE ip = later.ip) AS ip_by_is_attributed_mean,
  (SELECT avg(is_attributed) FROM training WHERE app = later.app) AS app_by_is_attributed_mean,
  (SELECT avg(is_attributed) FROM training WHERE ip = later.ip AND app = later.app)
    AS ip_app_by_is_attributed_mean,
  (SELECT avg(is_attributed) FROM training WHERE app = later.app AND channel = later.channel)
    AS app_channel_by_is_attributed_mean
FROM later
"""


def requested_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analyst-requested features for every click, in long format. Skipped requests are logged."""
    features, skipped = validate_requests(
        read_table(spark, data_dir, "feature_requests")
    )
    for request_id, reason in sorted(skipped.collect()):
        logger.warning("skipped feature request %d: %s", request_id, reason)
    long_df = melt(
        select_features(read_log(spark, data_dir), features), names(features), ROW_KEY
    )
    return long_df.select(
        *ROW_KEY, feature_name(names(features)), F.col("value").alias("feature_value")
    )
