"""Standard streaming features for a click log. Each factory creates a job that stores its data under `root`."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import start_of_hour
from clickloom.operators.features import (
    Count,
    DistinctCount,
    Mean,
    PreviousGap,
    Variance,
)
from clickloom.plans.feature_sets import NEXT_GAPS, RUNNING_COUNTS
from clickloom.streaming.aggregates import LiveAggregates
from clickloom.streaming.sequences import ClosedGaps, RunningFeatures

ARRIVAL_FEATURES = (*RUNNING_COUNTS, PreviousGap(("ip", "os", "device")))


def ip_hour_counts(spark: SparkSession, root: str) -> LiveAggregates:
    """Count clicks per ip and clock hour. Late clicks are assigned to their event-time hour."""
    click_count = Count(("ip", "hour_start"), alias="clicks")
    return LiveAggregates(
        spark, root, [click_count], {"hour_start": start_of_hour(F.col("click_time"))}
    )


def ip_variety(spark: SparkSession, root: str) -> LiveAggregates:
    """Compute exact distinct counts of channels, apps and device models per ip."""
    features = [DistinctCount("ip", column) for column in ("channel", "app", "device")]
    return LiveAggregates(spark, root, features)


def hour_moments(spark: SparkSession, root: str) -> LiveAggregates:
    """Compute the click count and the mean and variance of the click hour per (ip, app, os)."""
    keys = ("ip", "app", "os")
    features = [Count(keys), Mean(keys, "hour"), Variance(keys, "hour")]
    return LiveAggregates(spark, root, features, {"hour": F.hour("click_time")})


def arrival_features(spark: SparkSession, root: str) -> RunningFeatures:
    """Compute each click's running counts and the seconds since the previous click of its (ip, os, device)."""
    return RunningFeatures(spark, root, ARRIVAL_FEATURES)


def repeat_gaps(spark: SparkSession, root: str) -> ClosedGaps:
    """Compute the seconds from each click to the next one with the same five ids."""
    return ClosedGaps(spark, root, NEXT_GAPS[0])


FEATURE_STREAMS = {
    factory.__name__: factory
    for factory in (
        ip_hour_counts,
        ip_variety,
        hour_moments,
        arrival_features,
        repeat_gaps,
    )
}
