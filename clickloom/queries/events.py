"""Feature queries on a generic event table with string keys, floats, sub-second timestamps and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.features import (
    Count,
    DistinctCount,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    Variance,
)
from clickloom.operators.grouped import add_features
from clickloom.operators.positions import with_tiebreaker
from clickloom.sources.tables import read_table


def event_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the distinct event type count per user, and count, mean and variance per (user, event type)."""
    keys = ("user_id", "event_type")
    features = [
        DistinctCount(("user_id",), "event_type"),
        Count(keys),
        Mean(keys, "value"),
        Variance(keys, "value"),
    ]
    return add_features(read_table(spark, data_dir, "events"), features).drop(
        "ts", "value"
    )


EVENT_GROUPS_SQL = """
WITH users AS (
  SELECT user_id, count(DISTINCT event_type) AS user_id_by_event_type_countuniq FROM events GROUP BY ALL
),
types AS (
  SELECT user_id, event_type, count(*) AS user_id_event_type_count,
    avg(value) FILTER (NOT isnan(value)) AS user_id_event_type_by_value_mean,
    var_samp(value) FILTER (NOT isnan(value)) AS user_id_event_type_by_value_var
  FROM events GROUP BY ALL
)
SELECT * FROM (SELECT event_id, user_id, event_type FROM events)
LEFT JOIN users USING (user_id) LEFT JOIN types USING (user_id, event_type)
"""


def event_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time gaps and a running count per user, ordered by event ID, then timestamp (nulls last)."""
    events = read_table(spark, data_dir, "events").select("event_id", "user_id", "ts")
    keys = ("user_id",)
    features = [
        NextGap(keys, "ts"),
        PreviousGap(keys, "ts"),
        RunningCount(keys, "event_type"),
    ]
    order_by = ["event_id", F.isnull("ts"), "ts", "copy"]
    return add_features(with_tiebreaker(events, "copy"), features, order_by).drop(
        "copy"
    )


EVENT_SEQUENCES_SQL = """
WITH placed AS MATERIALIZED (
  SELECT event_id, user_id, ts, CASE WHEN user_id IS NOT NULL
    THEN row_number() OVER (PARTITION BY user_id ORDER BY event_id, ts NULLS LAST) - 1 END AS place
  FROM events
)
SELECT own.event_id, own.user_id, own.ts,
  CAST((floor((epoch_us(later.ts) - epoch_us(own.ts)) / 1e6) % 86400 + 86400) % 86400 AS FLOAT)
    AS user_id_nextClick,
  CAST((floor((epoch_us(own.ts) - epoch_us(earlier.ts)) / 1e6) % 86400 + 86400) % 86400 AS FLOAT)
    AS user_id_prevClick,
  own.place AS user_id_by_event_type_cumcount
FROM placed own
LEFT JOIN placed later ON later.user_id = own.user_id AND later.place = own.place + 1
LEFT JOIN placed earlier ON earlier.user_id = own.user_id AND earlier.place = own.place - 1
"""
