"""Gradient boosting hyperparameters and three standard presets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from clickloom.ml.weights import ClassCounts, ClassWeights


@dataclass(frozen=True)
class DecayingRate:
    """An exponential learning rate schedule that starts at `first` and is multiplied by `factor` each round."""

    first: float
    factor: float

    def __call__(self, index: int) -> float:
        return self.first * self.factor**index


@dataclass(frozen=True, kw_only=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    Attributes:
        rounds: Number of trees, or the maximum number when a validation set is used.
        patience: Stop early after this many rounds without improvement in the validation metric.
        learning_rate: A constant, or a function of the 0-based tree index.
        class_weights: Fixed weights, or 'balanced' to derive them from the training class counts.
        max_depth: Maximum tree depth, measured in splits from root to leaf.
        max_leaves: Maximum number of leaves per tree. The highest-gain splits are kept.
        min_leaf_rows: Minimum number of sampled rows in a leaf.
        min_leaf_weight: Minimum Hessian sum, i.e. the sum of weight * p(1-p), in a leaf.
        min_gain: Gain that a split must exceed to be kept.
        l1: L1 regularization. Shrinks a leaf's gradient sum towards 0 by this amount.
        l2: L2 regularization. Added to a leaf's Hessian sum.
        bins: Maximum number of bins per predictor, including one for missing or other values.
        bin_sample_rows: Approximate number of rows sampled to compute the bin edges.
        row_share: Fraction of rows sampled for each tree.
        column_share: Fraction of predictors sampled for each tree.
        node_column_share: Fraction of the tree's predictors sampled for each split.
        seed: Random seed for row and predictor sampling.
    """

    rounds: int = 100
    patience: int = 50
    learning_rate: float | Callable[[int], float] = 0.1
    class_weights: ClassWeights | Literal["balanced"] = ClassWeights()
    max_depth: int = 7
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    bins: int = 100
    bin_sample_rows: int = 200_000
    row_share: float = 1.0
    column_share: float = 1.0
    node_column_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if min(self.rounds, self.patience, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError("rounds, patience, depth and leaf rows must be at least 1")
        if not 3 <= self.bins <= 256:
            raise ValueError("bins must be from 3 to 256")
        if not all(
            0 < fraction <= 1
            for fraction in (self.row_share, self.column_share, self.node_column_share)
        ):
            raise ValueError("row and column shares must be above 0 and at most 1")

    def with_rounds(self, num_rounds: int) -> BoostingSettings:
        """Return a copy of the settings with the given number of rounds."""
        return replace(self, rounds=num_rounds)

    def rate(self, index: int) -> float:
        """Return the learning rate for the tree at the 0-based `index`."""
        return (
            self.learning_rate(index)
            if callable(self.learning_rate)
            else self.learning_rate
        )

    def weights(self, counts: ClassCounts) -> ClassWeights:
        """Resolve the class weights for the given training class counts."""
        return (
            ClassWeights.balancing(counts)
            if self.class_weights == "balanced"
            else self.class_weights
        )


INSTALL_WEIGHTS = ClassWeights(positive=200.0)

# Install prediction model trained on the engineered features.
FULL_MODEL = BoostingSettings(
    rounds=5000,
    patience=50,
    learning_rate=DecayingRate(0.1, 0.998),
    class_weights=INSTALL_WEIGHTS,
    max_depth=7,
    max_leaves=50,
    min_leaf_rows=10,
    l1=1.0,
    bins=100,
    row_share=0.8,
    column_share=0.3,
)

# Baseline that treats the raw IDs as categorical features.
CATEGORICAL_BASELINE = BoostingSettings(
    rounds=2000,
    learning_rate=0.1,
    class_weights="balanced",
    max_depth=7,
    max_leaves=50,
    min_leaf_rows=20,
    min_leaf_weight=3.0,
    bins=100,
    row_share=0.7,
    column_share=0.6,
)

# Baseline that treats the raw IDs as numeric features.
NUMERIC_BASELINE = BoostingSettings(
    rounds=1000,
    learning_rate=0.1,
    max_depth=3,
    min_leaf_weight=10.0,
    min_gain=0.1,
    l1=0.1,
    l2=1.0,
    bins=256,
    row_share=0.8,
    column_share=0.8,
    node_column_share=0.8,
)
