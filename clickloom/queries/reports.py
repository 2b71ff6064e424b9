"""Traffic and feature quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.features import names
from clickloom.operators.key_sets import group_by_key_set
from clickloom.plans.click_log import (
    union_clicks,
    is_labelled,
    select_features,
    read_log,
)
from clickloom.plans.feature_sets import (
    ACTIVE,
    GROUP_FEATURES,
    MODEL_FEATURES,
    NEXT_GAPS,
    WHOLE_NUMBER_FEATURES,
)
from clickloom.plans.matrix import feature_matrix
from clickloom.plans.splits import split_name
from clickloom.queries.sql_parts import (
    LOG_CTE,
    LOG_ORDER,
    MATRIX_CTE,
    SPLIT_MATRIX_CTE,
    unpivot_sql,
    keys_not_null_sql,
)
from clickloom.reports import feature_quality, traffic
from clickloom.schema import LABEL
from clickloom.sources.tables import read_clicks, read_table


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP's click volume, distinct counts, click gaps and installs to help detect click farms."""
    return traffic.ip_activity(read_log(spark, data_dir))


IP_ACTIVITY_SQL = f"""
WITH {MATRIX_CTE}
SELECT ip, count(*) AS clicks, count(is_attributed) AS labelled_clicks,
  count(*) FILTER (is_attributed = 1) AS installs, avg(is_attributed) AS install_rate,
  count(DISTINCT app) AS apps, count(DISTINCT channel) AS channels, count(DISTINCT device) AS devices,
  count(DISTINCT date_trunc('hour', click_time)) AS active_hours, var_samp(hour) AS hour_var,
  avg(ip_os_device_nextClick) AS mean_gap, count(*) FILTER (ip_os_device_nextClick = 0) AS zero_gaps
FROM matrix WHERE ip IS NOT NULL GROUP BY ip
"""


def channel_traffic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report installs, the top IP and clicks from non-converting IPs per app and publisher channel."""
    return traffic.channel_quality(read_table(spark, data_dir, "train_clicks"))


CHANNEL_QUALITY_SQL = """
WITH marked AS (
  SELECT *, count(*) OVER (PARTITION BY app, channel, ip) AS ip_clicks,
    ip IS NOT NULL AND max(is_attributed) OVER (PARTITION BY ip) = 0 AS barren
  FROM train_clicks
)
SELECT app, channel, count(*) AS clicks, count(*) FILTER (is_attributed = 1) AS installs,
  avg(is_attributed) AS install_rate, count(DISTINCT ip) AS ips,
  first(ip ORDER BY ip_clicks DESC, ip) FILTER (ip IS NOT NULL) AS top_ip,
  max(ip_clicks) FILTER (ip IS NOT NULL) AS top_ip_clicks, count(*) FILTER (barren) AS barren_clicks
FROM marked WHERE app IS NOT NULL AND channel IS NOT NULL GROUP BY app, channel
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, installs and IPs per hour, to compare the labelled period with the test period."""
    return traffic.traffic_by_hour(read_log(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
WITH {LOG_CTE},
marked AS (SELECT *, click_time = min(click_time) OVER (PARTITION BY ip) AS is_first FROM log)
SELECT date_trunc('hour', click_time) AS hour_start, dayofweek, count(*) AS clicks,
  count(is_attributed) AS labelled_clicks, count(*) FILTER (is_attributed = 1) AS installs,
  avg(is_attributed) AS install_rate, count(DISTINCT ip) AS ips,
  count(DISTINCT ip) FILTER (is_first) AS new_ips
FROM marked GROUP BY ALL
"""


def feature_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grouped feature's maximum and how many clicks would overflow its downcast type."""
    return feature_quality.maxima(
        feature_matrix(read_log(spark, data_dir)), MODEL_FEATURES
    )


FEATURE_MAXIMA_SQL = f"""
WITH {MATRIX_CTE}
SELECT feature, max(value) AS max_value,
  count(*) FILTER (value > 65535 AND (feature LIKE '%cumcount' OR feature LIKE '%countuniq')
    OR value > 4294967295 AND feature LIKE '%count') AS overflow_clicks
FROM ({unpivot_sql(names(MODEL_FEATURES), "source", "matrix")}) GROUP BY feature
"""


def feature_profile_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each predictor's null count, range, mean and variance per split to detect drift."""
    labelled, unlabelled = read_clicks(spark, data_dir)
    matrix = feature_matrix(union_clicks(labelled, unlabelled)).withColumn(
        "split_name", split_name(labelled)
    )
    return feature_quality.profile(matrix, ACTIVE.predictors.names, by="split_name")


PREDICTOR_PROFILE_SQL = f"""
WITH {SPLIT_MATRIX_CTE}
SELECT split_name, feature, count(*) AS clicks, count(*) - count(value) AS missing,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, var_samp(value) AS variance
FROM ({unpivot_sql(ACTIVE.predictors.names, "split_name", "split_matrix")}) GROUP BY ALL
"""


def feature_install_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the install rate per value bucket for each gap and count feature."""
    labelled = select_features(
        read_log(spark, data_dir), WHOLE_NUMBER_FEATURES, LABEL
    ).filter(is_labelled())
    return feature_quality.install_rates(labelled, names(WHOLE_NUMBER_FEATURES))


RATES_BY_FEATURE_SIZE_SQL = f"""
WITH {MATRIX_CTE}
SELECT feature,
  CASE WHEN value IS NULL THEN -1 WHEN value = 0 THEN 0
    ELSE 1::BIGINT << (length(bin(value::BIGINT)) - 1) END AS bucket_from,
  count(*) AS clicks, count(*) FILTER (is_attributed = 1) AS installs, avg(is_attributed) AS install_rate
FROM ({unpivot_sql(names(WHOLE_NUMBER_FEATURES), "source, is_attributed", "matrix")})
WHERE source = 'train' GROUP BY ALL
"""


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the grouped features by how well each predicts installs, using univariate AUC."""
    labelled = feature_matrix(read_log(spark, data_dir)).filter(is_labelled())
    return feature_quality.auc_ranking(labelled, MODEL_FEATURES)


FEATURE_AUC_SQL = f"""
WITH {MATRIX_CTE},
scores AS (
  SELECT *, coalesce(round(value, 6), -1) AS score
  FROM ({unpivot_sql(names(MODEL_FEATURES), "source, is_attributed", "matrix")}) WHERE source = 'train'
),
ranks AS (
  SELECT *, rank() OVER (PARTITION BY feature ORDER BY score)
    + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mean_rank
  FROM scores
),
areas AS (
  SELECT feature, feature_index,
    (avg(mean_rank) FILTER (is_attributed = 1) - (sum(is_attributed) + 1) / 2)
      / nullif(sum(1 - is_attributed), 0) AS auc
  FROM ranks GROUP BY ALL
)
SELECT *, greatest(auc, 1 - auc) AS strength,
  CAST(row_number() OVER (ORDER BY strength DESC NULLS LAST, feature_index) AS INT) AS feature_rank
FROM areas
"""


def unseen_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each aggregation key set, count the test clicks whose key is absent from the labelled data."""
    return feature_quality.key_coverage(
        read_log(spark, data_dir), list(group_by_key_set(GROUP_FEATURES))
    )


KEY_COVERAGE_SQL = f"WITH {LOG_CTE}\n" + "\nUNION ALL ".join(f"""(
WITH train AS (SELECT {", ".join(keys)} FROM log WHERE source = 'train' AND {keys_not_null_sql(keys)}),
test AS (SELECT {", ".join(keys)} FROM log WHERE source = 'test' AND {keys_not_null_sql(keys)})
SELECT '{"_".join(keys)}' AS key_set,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM train)) AS train_groups,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM test)) AS test_groups,
  (SELECT count(*) FROM (FROM test EXCEPT FROM train)) AS unseen_groups,
  (SELECT count(*) FROM test ANTI JOIN train USING ({", ".join(keys)})) AS unseen_clicks,
  (SELECT count(*) FROM test_clicks) - (SELECT count(*) FROM test) AS null_key_clicks
)""" for keys in group_by_key_set(GROUP_FEATURES))


def gap_wrap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often late-arriving rows and gaps of a day or more distort the next-click features."""
    return feature_quality.gap_distortions(
        read_log(spark, data_dir), [gap.keys for gap in NEXT_GAPS]
    )


GAP_DISTORTIONS_SQL = f"WITH {LOG_CTE}\n" + "\nUNION ALL ".join(f"""
SELECT '{"_".join(gap.keys)}' AS key_set, count(gap) AS gaps, count(*) FILTER (gap = 0) AS zero_gaps,
  count(*) FILTER (gap < 0) AS negative_gaps, count(*) FILTER (gap >= 86400) AS day_gaps,
  min(gap) AS min_gap, max(gap) AS max_gap
FROM (
  SELECT date_diff('second', click_time,
    lead(click_time) OVER (PARTITION BY {", ".join(gap.keys)} ORDER BY {LOG_ORDER})) AS gap
  FROM log WHERE {keys_not_null_sql(gap.keys)})""" for gap in NEXT_GAPS)
