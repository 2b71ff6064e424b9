"""Boosted decision stumps with exact split finding, producing a short, deterministic rule list."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clickloom.functions.numbers import fill_missing, sigmoid
from clickloom.ml.weights import ClassWeights
from clickloom.operators.reshape import melt
from clickloom.runtime.scratch import ScratchFolder

SUM_COLUMNS = ("gradient", "curvature", "rows")

# Gains are divided by the Hessian sum and rounded to this many decimals before comparison, so equivalent
# splits tie despite differences in floating-point summation order.
GAIN_DECIMALS = 10


class Stump(NamedTuple):
    """A decision stump that adds `left_value` to the log-odds if `feature <= threshold`, else `right_value`."""

    feature: str
    threshold: int
    gain: float
    left_value: float
    right_value: float

    def value(self) -> Column:
        """Return the stump's contribution to each row's log-odds."""
        goes_left = fill_missing(F.col(self.feature)) <= self.threshold
        return F.when(goes_left, self.left_value).otherwise(self.right_value)


def stump_margin(stumps: Sequence[Stump]) -> Column:
    """Return each row's log-odds, summed over all stumps."""
    return sum((stump.value() for stump in stumps), F.lit(0.0))


def boost_stumps(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_rounds: int,
    learning_rate: Callable[[int], float],
    weights: ClassWeights = ClassWeights(),
    min_side_rows: int = 1,
) -> list[Stump]:
    """Fit up to `num_rounds` stumps on integer features using Newton steps on the logistic loss.

    Nulls are treated as -1. Every distinct value is evaluated as a threshold on the full dataset. Ties
    are broken by feature order, then by the lowest threshold.
    """
    stumps: list[Stump] = []
    with ScratchFolder(df.sparkSession, "stumps") as scratch:
        feature_cols = (
            fill_missing(F.col(name)).cast("bigint").alias(name) for name in features
        )
        train_df = scratch.keep(df.select(*feature_cols, F.col(label).alias("label")))
        max_abs_value = (
            melt(train_df, features, value_type="bigint")
            .agg(F.max(F.abs("value")))
            .first()[0]
            or 0
        )
        for index in range(num_rounds):
            value_sums_df = _sums_by_value(
                train_df, features, stump_margin(stumps), weights
            ).persist()
            try:
                thresholds_df = _sums_by_threshold(
                    value_sums_df, band_bits=max_abs_value.bit_length() // 2
                )
                best_split = _find_best_split(thresholds_df, min_side_rows)
            finally:
                value_sums_df.unpersist()
            if best_split is None:
                break
            left, right = best_split.left_step * learning_rate(
                index
            ), best_split.right_step * learning_rate(index)
            stumps.append(
                Stump(
                    features[best_split.feature_index],
                    best_split.value,
                    best_split.gain,
                    left,
                    right,
                )
            )
    return stumps


def _sums_by_value(
    df: DataFrame, features: Sequence[str], margin: Column, weights: ClassWeights
) -> DataFrame:
    """Aggregate `SUM_COLUMNS` (gradient, Hessian and row count) by feature and value."""
    score = F.col("score")
    weight = weights.of(F.col("label"))
    gradients_df = (
        df.withColumn("score", sigmoid(margin))
        .withColumn("gradient", weight * (F.col("label") - score))
        .withColumn("curvature", weight * score * (1 - score))
        .withColumn("rows", F.lit(1))
    )
    sums = (F.sum(name).alias(name) for name in SUM_COLUMNS)
    return (
        melt(gradients_df, features, SUM_COLUMNS, "bigint")
        .groupBy("feature_index", "value")
        .agg(*sums)
    )


def _sums_by_threshold(value_sums_df: DataFrame, band_bits: int) -> DataFrame:
    """Compute the left, right and total sums of `SUM_COLUMNS` for each feature and candidate threshold.

    A feature's cardinality can be as high as the row count of a hot key. To keep window partitions small,
    cumulative sums are computed within bands about sqrt(value range) wide, then across the bands.
    """
    value_sums_df = value_sums_df.withColumn("band", F.shiftright("value", band_bits))
    feature_window = Window.partitionBy("feature_index").orderBy("band")
    preceding_window = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = feature_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_sums_df = value_sums_df.groupBy("feature_index", "band").agg(
        *(
            F.zeroifnull(F.sum(F.sum(name)).over(preceding_window)).alias(
                f"earlier_{name}"
            )
            for name in SUM_COLUMNS
        ),
        *(
            F.sum(F.sum(name)).over(full_window).alias(f"all_{name}")
            for name in SUM_COLUMNS
        ),
    )
    band_window = Window.partitionBy("feature_index", "band").orderBy("value")
    cumulative_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        value_sums_df.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in SUM_COLUMNS}
        )
        .join(band_sums_df, ["feature_index", "band"])
        .withColumns(
            {
                f"left_{name}": F.col(f"earlier_{name}") + F.col(name)
                for name in SUM_COLUMNS
            }
        )
        .withColumns(
            {
                f"right_{name}": F.col(f"all_{name}") - F.col(f"left_{name}")
                for name in SUM_COLUMNS
            }
        )
    )


def _find_best_split(thresholds_df: DataFrame, min_side_rows: int) -> Row | None:
    """Return the highest-gain split with the Newton step for each side, or None if no split is valid."""
    sides = ("left", "right", "all")
    newton_steps = {
        side: F.try_divide(f"{side}_gradient", f"{side}_curvature") for side in sides
    }
    leaf_gains = {
        side: F.col(f"{side}_gradient") * newton_steps[side] for side in sides
    }
    gain = leaf_gains["left"] + leaf_gains["right"] - leaf_gains["all"]
    return (
        thresholds_df.filter(
            (F.least("left_rows", "right_rows") >= min_side_rows) & gain.isNotNull()
        )
        .select(
            F.rint(gain / F.col("all_curvature") * 10**GAIN_DECIMALS).alias("rank"),
            "feature_index",
            "value",
            gain.alias("gain"),
            newton_steps["left"].alias("left_step"),
            newton_steps["right"].alias("right_step"),
        )
        .orderBy(F.desc("rank"), "feature_index", "value")
        .first()
    )
