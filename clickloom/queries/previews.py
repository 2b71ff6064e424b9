"""The `models` queries limited to `PREVIEW_ROUNDS` trees, for a first look at new data.

This is enough trees to compare and explain models, but too few to trigger early stopping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.queries import models

PREVIEW_ROUNDS = 10


def fit_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.fit_early_stopping`."""
    return models.fit_early_stopping(spark, data_dir, PREVIEW_ROUNDS)


def refit_best_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.refit_best_rounds`."""
    return models.refit_best_rounds(spark, data_dir, PREVIEW_ROUNDS)


def eval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A preview of `models.eval_history`."""
    return models.eval_history(spark, data_dir, PREVIEW_ROUNDS)


def multi_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.multi_metric_history`."""
    return models.multi_metric_history(spark, data_dir, PREVIEW_ROUNDS)


def custom_metric_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.custom_metric_stopping`."""
    return models.custom_metric_stopping(spark, data_dir, PREVIEW_ROUNDS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.feature_importance`."""
    return models.feature_importance(spark, data_dir, PREVIEW_ROUNDS)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.saved_model_scoring`."""
    return models.saved_model_scoring(spark, data_dir, PREVIEW_ROUNDS)


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.feature_set_comparison`."""
    return models.feature_set_comparison(spark, data_dir, PREVIEW_ROUNDS)


def baseline_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.baseline_holdout_scores`."""
    return models.baseline_holdout_scores(spark, data_dir, PREVIEW_ROUNDS)


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preview of `models.daily_backtest`."""
    return models.daily_backtest(spark, data_dir, PREVIEW_ROUNDS)
