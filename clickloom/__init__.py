"""Feature engineering, gradient-boosted trees and scoring for ad-click logs and other event tables on Spark."""

from clickloom.ml.boosting import BoostedTrees
from clickloom.ml.model import BoostedModel
from clickloom.ml.predictors import Predictors
from clickloom.ml.settings import BoostingSettings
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

__all__ = [
    "BoostedModel",
    "BoostedTrees",
    "BoostingSettings",
    "Count",
    "DistinctCount",
    "Mean",
    "NextGap",
    "Predictors",
    "PreviousGap",
    "RunningCount",
    "Variance",
    "add_features",
]
