"""SQL fragments and CTEs shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from clickloom.operators.features import Feature
from clickloom.plans.feature_sets import MODEL_FEATURES

LOG_ORDER = "source DESC, row_id"

_WINDOW_BY_KIND = {
    "count": "count(*) OVER ({group})",
    "countuniq": "count(DISTINCT {value}) OVER ({group})",
    "mean": "avg({value}) OVER ({group})",
    "var": "var_samp({value}) OVER ({group})",
    "cumcount": "row_number() OVER ({ordered}) - 1",
    "nextClick": (
        "CAST((date_diff('second', click_time, lead(click_time) OVER ({ordered}))"
        " % 86400 + 86400) % 86400 AS FLOAT)"
    ),
    "prevClick": (
        "CAST((date_diff('second', lag(click_time) OVER ({ordered}), click_time)"
        " % 86400 + 86400) % 86400 AS FLOAT)"
    ),
}


def keys_not_null_sql(keys: Iterable[str]) -> str:
    """Build a SQL predicate requiring every key to be non-null."""
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def feature_columns_sql(features: Iterable[Feature]) -> str:
    """Render the features as SQL window expressions over the click log."""
    columns = []
    for feature in features:
        partition_clause = f"PARTITION BY {', '.join(feature.keys)}"
        window_expr = _WINDOW_BY_KIND[feature.kind].format(
            value=feature.value,
            group=partition_clause,
            ordered=f"{partition_clause} ORDER BY {LOG_ORDER}",
        )
        columns.append(
            f"CASE WHEN {keys_not_null_sql(feature.keys)} THEN {window_expr} END AS {feature.name}"
        )
    return ",\n    ".join(columns)


def unpivot_sql(columns: Iterable[str], id_columns: str, table: str) -> str:
    """Build SQL that unpivots `columns` of `table` into rows of `feature`, `feature_index` and `value`."""
    return "\nUNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS feature, {index} AS feature_index,"
        f" CAST({name} AS DOUBLE) AS value FROM {table}"
        for index, name in enumerate(columns)
    )


LOG_CTE = """log AS (
  SELECT *, CAST(hour(click_time) AS INT) AS hour, CAST(day(click_time) AS INT) AS day,
    CAST(minute(click_time) AS INT) AS minute, CAST(second(click_time) AS INT) AS second,
    CAST(isodow(click_time) - 1 AS INT) AS dayofweek
  FROM (
    SELECT 'train' AS source, * EXCLUDE (attributed_time) FROM train_clicks
    UNION ALL BY NAME SELECT 'test' AS source, * FROM test_clicks)
)"""

MATRIX_CTE = f"""{LOG_CTE},
matrix AS MATERIALIZED (
  SELECT source, row_id, click_id, ip, click_time, is_attributed,
    {feature_columns_sql(MODEL_FEATURES)},
    app, device, os, channel, hour, day, minute, second, dayofweek
  FROM log
)"""

HOLDOUT_CTE = """holdout AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY row_id DESC) <= count(*) OVER () * 20000000 // 184903890
    THEN 'valid' ELSE 'train' END AS split_name
  FROM train_clicks
)"""

SPLIT_MATRIX_CTE = f"""{MATRIX_CTE},
{HOLDOUT_CTE},
split_matrix AS MATERIALIZED (
  SELECT matrix.*, coalesce(holdout.split_name, 'test') AS split_name
  FROM matrix LEFT JOIN (SELECT 'train' AS source, row_id, split_name FROM holdout) holdout
    USING (source, row_id)
)"""

WORKING_RANGE_CTE = """working_range AS (
  SELECT * FROM train_clicks
  QUALIFY row_number() OVER (ORDER BY row_id) - count(*) OVER () * 74903889 // 184903890
    BETWEEN 1 AND count(*) OVER () * 100000000 // 184903890
)"""
