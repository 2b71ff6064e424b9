"""Approximate features and reports computed from fixed-size sketches of the click log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.keys import concat_keys
from clickloom.operators import sketches
from clickloom.operators.features import DistinctCount, names
from clickloom.plans.click_log import is_labelled, read_log
from clickloom.plans.feature_sets import MODEL_FEATURES
from clickloom.plans.matrix import feature_matrix
from clickloom.queries.sql_parts import LOG_CTE, keys_not_null_sql
from clickloom.runtime.parallel import run_concurrently
from clickloom.runtime.scratch import ScratchFolder, materialize
from clickloom.sources.tables import read_table

SOURCE_KEY_SETS = (("ip",), ("ip", "device", "os"))
HEAVY_HITTER_FRACTION = 0.002


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct IP count per app, channel, (app, channel) and (device, os)."""
    log = read_log(spark, data_dir)
    app_channel_sketches = materialize(
        sketches.distinct_sketches(log, ("app", "channel"), "ip")
    )
    device_os_sketches = sketches.distinct_sketches(log, ("device", "os"), "ip")
    sketches_by_keys = {
        ("app",): app_channel_sketches,
        ("channel",): app_channel_sketches,
        ("app", "channel"): app_channel_sketches,
        ("device", "os"): device_os_sketches,
    }
    estimate_dfs = (
        sketches.estimate_distinct(sketch_df, keys).select(
            F.lit(DistinctCount(keys, "ip").name).alias("feature"),
            concat_keys(keys).alias("group_key"),
            F.col("row_count").alias("clicks"),
            "estimate",
        )
        for keys, sketch_df in sketches_by_keys.items()
    )
    return reduce(DataFrame.union, estimate_dfs)


def approx_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test click's (ip, app) count from a saved Count-Min sketch, not a full count table."""
    sketch_path = ScratchFolder(spark, "sketch").path
    log = read_log(spark, data_dir)
    sketches.CountMinSketch.build(log, ("ip", "app"), error=0.0001, doubt=0.007).save(
        sketch_path
    )
    test_clicks = read_table(spark, data_dir, "test_clicks").select(
        "click_id", "ip", "app"
    )
    return sketches.CountMinSketch.load(spark, sketch_path).with_estimate(test_clicks)


def approx_heavy_sources(
    spark: SparkSession, data_dir: str, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find IPs and (ip, device, os) groups with at least `min_fraction` of clicks, without counting every key."""
    log = read_log(spark, data_dir)
    actions = [
        partial(sketches.heavy_groups, log, keys, min_fraction)
        for keys in SOURCE_KEY_SETS
    ]
    heavy_hitter_dfs = (
        heavy_hitters.select(
            F.lit("_".join(keys)).alias("key_set"),
            concat_keys(keys).alias("group_key"),
            F.col("count").alias("estimate"),
        )
        for keys, heavy_hitters in zip(
            SOURCE_KEY_SETS, run_concurrently(spark, actions)
        )
    )
    return reduce(DataFrame.union, heavy_hitter_dfs)


HEAVY_SOURCES_SQL = f"WITH {LOG_CTE}\n" + "\nUNION ALL ".join(
    f"""
SELECT '{"_".join(keys)}' AS key_set, concat_ws('_', {", ".join(keys)}) AS group_key, count(*) AS estimate
FROM log WHERE {keys_not_null_sql(keys)} GROUP BY ALL HAVING count(*) >= {HEAVY_HITTER_FRACTION} * (SELECT count(*) FROM log)"""
    for keys in SOURCE_KEY_SETS
)


def approx_feature_bins(
    spark: SparkSession, data_dir: str, num_bins: int = 100
) -> DataFrame:
    """Compute approximate quantile bin edges for each grouped feature over the labelled clicks."""
    labelled = feature_matrix(read_log(spark, data_dir)).filter(is_labelled())
    return sketches.quantile_edges(labelled, names(MODEL_FEATURES), num_bins)
