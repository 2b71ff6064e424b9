"""Traffic reports by IP, channel and hour for detecting click fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import start_of_hour
from clickloom.operators.features import NextGap
from clickloom.plans.click_log import is_labelled, with_features
from clickloom.schema import LABEL


def ip_activity(log: DataFrame) -> DataFrame:
    """Aggregate clicks, distinct counts, click gaps and installs by IP. Gaps are per (ip, os, device)."""
    gap = NextGap(("ip", "os", "device"), alias="gap")
    return (
        with_features(log.filter(F.isnotnull("ip")), [gap])
        .groupBy("ip")
        .agg(
            *_volume_aggregates(),
            F.try_divide(_count_installs(), F.count_if(is_labelled())).alias(
                "install_rate"
            ),
            F.count_distinct("app").alias("apps"),
            F.count_distinct("channel").alias("channels"),
            F.count_distinct("device").alias("devices"),
            F.count_distinct(start_of_hour(F.col("click_time"))).alias("active_hours"),
            F.var_samp("hour").alias("hour_var"),
            F.avg("gap").alias("mean_gap"),
            F.count_if(F.col("gap") == 0).alias("zero_gaps"),
        )
    )


def channel_quality(labelled: DataFrame) -> DataFrame:
    """Report installs, the top IP and clicks from non-converting IPs per app and publisher channel."""
    # Pre-aggregate to one row per (app, channel, ip) so high-volume IPs do not skew later steps.
    ip_counts = labelled.groupBy("app", "channel", "ip").agg(
        F.count("*").alias("clicks"), _count_installs().alias("installs")
    )
    converting_ips = (
        labelled.filter(F.col(LABEL) == 1)
        .select("ip", F.lit(True).alias("installer"))
        .distinct()
    )
    has_ip = F.isnotnull("ip")
    top_ip = F.min(
        F.when(has_ip, F.struct((-F.col("clicks")).alias("negated_clicks"), "ip"))
    )
    return (
        ip_counts.dropna(subset=["app", "channel"])
        .join(converting_ips, "ip", "left")
        .groupBy("app", "channel")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("installs").alias("installs"),
            (F.sum("installs") / F.sum("clicks")).alias("install_rate"),
            F.count("ip").alias("ips"),
            top_ip["ip"].alias("top_ip"),
            (-top_ip["negated_clicks"]).alias("top_ip_clicks"),
            F.sum(
                F.when(has_ip & F.isnull("installer"), F.col("clicks")).otherwise(0)
            ).alias("barren_clicks"),
        )
    )


def traffic_by_hour(log: DataFrame) -> DataFrame:
    """Count clicks, installs, active IPs and first-seen IPs for each hour with at least one click."""
    ip_counts = log.groupBy(
        start_of_hour(F.col("click_time")).alias("hour_start"), "ip"
    ).agg(*_volume_aggregates())
    new_ip_counts = (
        log.filter(F.isnotnull("ip"))
        .groupBy("ip")
        .agg(start_of_hour(F.min("click_time")).alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.count("*").alias("new_ips"))
    )
    hourly_stats = ip_counts.groupBy("hour_start").agg(
        F.weekday("hour_start").alias("dayofweek"),
        *(
            F.sum(name).alias(name)
            for name in ("clicks", "labelled_clicks", "installs")
        ),
        F.try_divide(F.sum("installs"), F.sum("labelled_clicks")).alias("install_rate"),
        F.count("ip").alias("ips"),
    )
    return hourly_stats.join(new_ip_counts, "hour_start", "left").fillna({"new_ips": 0})


def _count_installs() -> Column:
    return F.count_if(F.col(LABEL) == 1)


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("clicks"),
        F.count_if(is_labelled()).alias("labelled_clicks"),
        _count_installs().alias("installs"),
    ]
