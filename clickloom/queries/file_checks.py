"""Data quality checks on incoming click files whose raw lines are stored in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.deliveries import infer_column_types, find_rejected_lines
from clickloom.sources.tables import read_table


def _is_timestamp_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"coalesce(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column}, false)"


def _is_valid_id_sql(column: str, max_value: int) -> str:
    in_range = f"coalesce(try_cast({column} AS HUGEINT) <= {max_value}, false)"
    return f"({column} = '' OR regexp_full_match({column}, '[0-9]+') AND {in_range})"


DATA_LINES_CTE = """headers AS (
  SELECT file_name, min(line_no) AS header_no, string_split(arg_min(line_text, line_no), ',') AS header
  FROM click_file_lines GROUP BY file_name
),
data_lines AS (
  SELECT *, string_split(line_text, ',') AS fields FROM click_file_lines JOIN headers USING (file_name)
  WHERE line_no > header_no AND line_text <> ''
)"""

VALIDATED_LINES_CTE = f"""{DATA_LINES_CTE},
bound AS (
  SELECT *, fields[list_position(header, 'ip')] AS ip, fields[list_position(header, 'app')] AS app,
    fields[list_position(header, 'device')] AS device, fields[list_position(header, 'os')] AS os,
    fields[list_position(header, 'channel')] AS channel,
    fields[list_position(header, 'click_time')] AS click_time,
    fields[list_position(header, 'is_attributed')] AS is_attributed
  FROM data_lines
),
judged AS (
  SELECT *, CASE
    WHEN NOT list_has_all(header, ['ip', 'app', 'device', 'os', 'channel', 'click_time', 'is_attributed'])
      THEN 'header'
    WHEN len(fields) <> len(header) THEN 'field_count'
    WHEN NOT {_is_valid_id_sql("ip", 4294967295)} THEN 'ip'
    WHEN NOT {_is_valid_id_sql("app", 65535)} THEN 'app'
    WHEN NOT {_is_valid_id_sql("device", 65535)} THEN 'device'
    WHEN NOT {_is_valid_id_sql("os", 65535)} THEN 'os'
    WHEN NOT {_is_valid_id_sql("channel", 65535)} THEN 'channel'
    WHEN NOT {_is_timestamp_sql("click_time")} THEN 'click_time'
    WHEN is_attributed NOT IN ('0', '1') THEN 'is_attributed' END AS reason
  FROM bound
)"""


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV line that fails validation, with its rejection reason."""
    return find_rejected_lines(read_table(spark, data_dir, "click_file_lines"))


REJECTED_LINES_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all of its lines."""
    return infer_column_types(read_table(spark, data_dir, "click_file_lines"))


COLUMN_TYPES_SQL = rf"""
WITH {DATA_LINES_CTE},
columns AS (
  SELECT file_name, CAST(generate_subscripts(header, 1) - 1 AS INT) AS column_index,
    unnest(header) AS column_name
  FROM headers
),
cells AS (
  SELECT file_name, generate_subscripts(fields, 1) - 1 AS place, nullif(unnest(fields), '') AS cell
  FROM data_lines WHERE len(fields) = len(header)
)
SELECT columns.file_name, column_index, column_name,
  CASE WHEN count(cell) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'integer'
    WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
    WHEN bool_and(cell IS NULL OR {_is_timestamp_sql("cell")}) THEN 'time'
    ELSE 'text' END AS inferred_type,
  count(cell) AS filled
FROM columns LEFT JOIN cells ON cells.file_name = columns.file_name AND place = column_index
GROUP BY ALL
"""
