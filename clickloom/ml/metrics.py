"""Evaluation metrics for scores against binary labels, computed overall or per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.functions.keys import all_not_null
from clickloom.functions.numbers import search_sorted
from clickloom.ml.weights import ClassWeights
from clickloom.runtime.scratch import materialize
from clickloom.runtime.session import shuffle_partitions

# Approximate AUC uses a histogram with equal-width buckets on the log-odds scale. Clipping scores to
# these limits keeps each group under 190,000 buckets.
BUCKETS_PER_LOG_ODDS = 256
LOWEST_SCORE, HIGHEST_SCORE = 1e-300, 1 - 1e-16
SPLITS_PER_DENSE_BUCKET = 1024


def roc_auc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Compute exact ROC AUC, returning `positives`, `negatives` and `auc` for each `by` group.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counted as 0.5. It is null if either class is absent. Rows with a null score are ignored.

    Rows are first aggregated by score, then range-partitioned by the quantiles of the distinct scores,
    one range per task. Pairs within a range are counted in parallel, and pairs across ranges are derived
    from the per-range totals.
    """
    counts_df = _class_counts(scored_df.filter(F.isnotnull(score)), [*by, score], label)
    # Referencing both counts lets the quantile subquery reuse this shuffle instead of rescanning the input.
    counts_df = counts_df.filter(F.col("positives") + F.col("negatives") >= 0)
    num_ranges = shuffle_partitions(scored_df.sparkSession)
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges + 1))})"
    )
    bounds = counts_df.agg(
        F.approx_percentile(score, quantiles, 20 * num_ranges)
    ).scalar()
    range_id = search_sorted(F.col("cuts"), F.col(score), num_ranges)
    ranged_df = counts_df.withColumn("cuts", bounds).withColumn(
        "range", F.least(range_id, F.lit(num_ranges - 1))
    )
    ranged_df = ranged_df.drop("cuts").repartitionById(num_ranges, "range")
    range_stats_df = (
        ranged_df.withColumn(
            "wins",
            _concordant_pairs(
                Window.partitionBy("range", *by).orderBy(score), ties=0.5
            ),
        )
        .groupBy("range", *by)
        .agg(*_sums("positives", "negatives", "wins"))
    )
    # The collected list stays small: each group has at most one row per shuffle partition.
    sorted_stats = F.sort_array(
        F.collect_list(F.struct("range", "positives", "negatives", "wins"))
    )
    initial_stats = F.struct(
        F.lit(0).cast("bigint").alias("negatives"), F.lit(0.0).alias("wins")
    )
    concordant_pairs = F.aggregate(sorted_stats, initial_stats, _merge_range_stats)[
        "wins"
    ]
    return (
        range_stats_df.groupBy(*by)
        .agg(*_sums("positives", "negatives"), concordant_pairs.alias("wins"))
        .select(*by, "positives", "negatives", _pair_fraction("wins").alias("auc"))
    )


def score_metrics_by(
    scored_df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label"
) -> DataFrame:
    """Compute `row_count`, `positives`, `mean_score` and exact `auc` per group, for error analysis."""
    scored_df = scored_df.filter(all_not_null(by))
    stats_df = scored_df.groupBy(*by).agg(
        F.count(score).alias("row_count"), F.avg(score).alias("mean_score")
    )
    auc_df = roc_auc(scored_df, by, score, label)
    return stats_df.join(auc_df, list(by)).select(
        *by, "row_count", "positives", "mean_score", "auc"
    )


def approx_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate `roc_auc` from a histogram of probabilities, with guaranteed bounds `auc_low` and `auc_high`.

    Only pairs within a bucket that holds several distinct scores are ambiguous. The lower bound treats
    them all as discordant and the upper bound as concordant. While a group's bounds differ by more than
    `tolerance`, another pass subdivides its dense buckets, of which it has at most `2 / tolerance`.
    """
    clipped = F.least(
        F.greatest(F.col(score), F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    )
    bucket = F.floor((F.log(clipped) - F.log1p(-clipped)) * BUCKETS_PER_LOG_ODDS).alias(
        "bucket"
    )
    # Wrap the group keys in a struct to make the joins null-safe.
    group_key = F.struct(F.lit(0), *by).alias("group")
    bucketed_df = scored_df.filter(F.isnotnull(score)).select(
        group_key, bucket, F.col(score).alias("value"), label
    )
    min_max = [F.min("value").alias("low"), F.max("value").alias("high")]
    histogram_df = materialize(
        _class_counts(bucketed_df, ["group", "bucket"], label, *min_max)
    )
    while not (dense_df := _find_dense_buckets(histogram_df, tolerance)).isEmpty():
        dense_df = materialize(dense_df)
        low = F.col("low")
        high = F.col("high")
        matched_df = bucketed_df.join(dense_df, ["group", "bucket"]).filter(
            F.col("value").between(low, high)
        )
        sub_id = F.floor(
            (F.col("value") - low) / (high - low) * SPLITS_PER_DENSE_BUCKET
        )
        split_df = _class_counts(
            matched_df,
            ["group", "bucket", F.struct(low, sub_id).alias("part")],
            label,
            *min_max,
        )
        unchanged_df = histogram_df.join(dense_df, ["group", "low"], "anti")
        histogram_df = materialize(unchanged_df.unionByName(split_df.drop("part")))

    window = Window.partitionBy("group").orderBy("low")
    is_tie = F.col("low") == F.col("high")
    tie_weights = {
        "auc": F.lit(0.5),
        "auc_low": F.when(is_tie, 0.5).otherwise(0.0),
        "auc_high": F.when(is_tie, 0.5).otherwise(1.0),
    }
    return (
        histogram_df.withColumns(
            {
                name: _concordant_pairs(window, weight)
                for name, weight in tie_weights.items()
            }
        )
        .groupBy(*(F.col("group")[key].alias(key) for key in by))
        .agg(*_sums("positives", "negatives", *tie_weights))
        .withColumns({name: _pair_fraction(name) for name in tie_weights})
    )


def _find_dense_buckets(histogram_df: DataFrame, tolerance: float) -> DataFrame:
    """Return buckets over their budget of ambiguous pairs, in groups whose AUC interval exceeds `tolerance`."""
    window = Window.partitionBy("group")
    pos_frac, neg_frac = (
        F.try_divide(name, F.sum(name).over(window))
        for name in ("positives", "negatives")
    )
    ambiguous_frac = F.when(F.col("low") < F.col("high"), pos_frac * neg_frac)
    return (
        histogram_df.withColumns(
            {
                "in_doubt": ambiguous_frac,
                "allowed": tolerance * (pos_frac + neg_frac) / 2,
            }
        )
        .withColumn("too_wide", F.sum("in_doubt").over(window) > tolerance)
        .filter(F.col("too_wide") & (F.col("in_doubt") > F.col("allowed")))
        .select("group", "bucket", "low", "high")
    )


def log_loss(
    score: str = "score", label: str = "label", weights: ClassWeights = ClassWeights()
) -> Column:
    """Return an aggregate expression for the weighted mean log loss, using the natural logarithm."""
    loss = -F.when(F.col(label) == 1, F.log(score)).otherwise(F.log1p(-F.col(score)))
    # Spark returns null for log(0), so a fully confident wrong prediction would otherwise add no loss.
    loss = F.when(F.isnotnull(score), F.coalesce(loss, F.lit(float("inf"))))
    weight = weights.of(F.col(label))
    return F.try_divide(F.sum(weight * loss), F.sum(F.when(F.isnotnull(score), weight)))


def log_loss_by(
    scored_df: DataFrame, by: Sequence[str], weights: ClassWeights
) -> DataFrame:
    """Compute `row_count`, unweighted `log_loss` and `weighted_log_loss` per group."""
    return scored_df.groupBy(*by).agg(
        F.count("score").alias("row_count"),
        log_loss().alias("log_loss"),
        log_loss(weights=weights).alias("weighted_log_loss"),
    )


@dataclass(frozen=True)
class Metric:
    """An evaluation metric for early stopping. `measure` takes a DataFrame with `label` and `score`.

    The optional `by_split` evaluates several dataset splits in one query. It takes a DataFrame that
    also has `split_name` and returns one (split name, value) row per split.
    """

    name: str
    measure: Callable[[DataFrame], float]
    higher_is_better: bool
    by_split: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def from_aggregate(
        cls, name: str, agg_expr: Column, higher_is_better: bool
    ) -> Metric:
        """Create a metric from an aggregate expression, such as `log_loss()`."""
        return cls(
            name,
            lambda df: df.agg(agg_expr).first()[0],
            higher_is_better,
            lambda df: df.groupBy("split_name").agg(agg_expr),
        )

    @classmethod
    def from_evaluator(cls, name: str, evaluator: Evaluator) -> Metric:
        """Create a metric from an MLlib evaluator configured to read `label` and `score`."""
        return cls(name, evaluator.evaluate, evaluator.isLargerBetter())

    def on_sets(
        self, scored_df: DataFrame, split_names: Sequence[str]
    ) -> dict[str, float]:
        """Evaluate the metric on each of the given dataset splits."""
        if not self.by_split:
            return {
                name: self.measure(scored_df.filter(F.col("split_name") == name))
                for name in split_names
            }
        values = dict(self.by_split(scored_df).collect())
        return {name: values[name] for name in split_names}


AUC = Metric(
    "auc",
    lambda df: roc_auc(df).first()["auc"],
    higher_is_better=True,
    by_split=lambda df: roc_auc(df, ["split_name"]).select("split_name", "auc"),
)


def _class_counts(
    scored_df: DataFrame, by: Sequence[str | Column], label: str, *extra_aggs: Column
) -> DataFrame:
    positives = F.count_if(F.col(label) == 1)
    negatives = F.count_if(F.col(label) == 0)
    return scored_df.groupBy(*by).agg(
        positives.alias("positives"), negatives.alias("negatives"), *extra_aggs
    )


def _concordant_pairs(window: WindowSpec, ties: Column | float) -> Column:
    """Count each row's concordant pairs over an ascending window, weighting same-row pairs by `ties`."""
    cum_negatives = F.sum("negatives").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.col("positives") * (cum_negatives - F.col("negatives") * (1.0 - ties))


def _merge_range_stats(lower: Column, higher: Column) -> Column:
    concordant_pairs = (
        lower["wins"]
        + higher["wins"]
        + higher["positives"].cast("double") * lower["negatives"]
    )
    return F.struct(
        (lower["negatives"] + higher["negatives"]).alias("negatives"),
        concordant_pairs.alias("wins"),
    )


def _sums(*columns: str) -> list[Column]:
    return [F.zeroifnull(F.sum(column)).alias(column) for column in columns]


def _pair_fraction(pair_count_col: str) -> Column:
    return F.try_divide(
        pair_count_col, F.col("positives").cast("double") * F.col("negatives")
    )
