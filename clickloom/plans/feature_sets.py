"""Feature and predictor definitions for the install model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from clickloom.ml.predictors import Predictors
from clickloom.operators.features import (
    Count,
    DistinctCount,
    Feature,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    Variance,
    names,
)

# The model's 24 grouped features, in predictor order: time to next click, running click counts,
# distinct counts, total click counts, and variances of the click hour or day.
NEXT_GAPS = (
    NextGap(("ip", "app", "device", "os", "channel")),
    NextGap(("ip", "os", "device")),
    NextGap(("ip", "os", "app", "device")),
    NextGap(("device", "channel")),
    NextGap(("app", "device", "channel")),
)
RUNNING_COUNTS = (
    RunningCount(("ip",), "os"),
    RunningCount(("ip", "device", "os"), "app"),
)
DISTINCT_COUNTS = (
    DistinctCount(("ip",), "channel"),
    DistinctCount(("ip", "device", "os"), "app"),
    DistinctCount(("ip", "day"), "hour"),
    DistinctCount(("ip",), "app"),
    DistinctCount(("ip", "app"), "os"),
    DistinctCount(("ip",), "device"),
    DistinctCount(("app",), "channel"),
)
COUNTS = (
    Count(("ip", "day", "hour")),
    Count(("ip", "app")),
    Count(("ip", "app", "os")),
    Count(("ip", "channel")),
    Count(("ip", "device", "os", "app")),
    Count(("ip", "device")),
    Count(("app", "channel")),
)
VARIANCES = (
    Variance(("ip", "day", "channel"), "hour"),
    Variance(("ip", "app", "os"), "hour"),
    Variance(("ip", "app", "channel"), "day"),
)

SEQUENCE_FEATURES = NEXT_GAPS + RUNNING_COUNTS
GROUP_FEATURES = DISTINCT_COUNTS + COUNTS + VARIANCES
MODEL_FEATURES = SEQUENCE_FEATURES + GROUP_FEATURES
WHOLE_NUMBER_FEATURES = SEQUENCE_FEATURES + DISTINCT_COUNTS + COUNTS

# Ten additional features that the model does not use by default.
PREVIOUS_GAPS = tuple(PreviousGap(gap.keys) for gap in NEXT_GAPS)
DEVICE_GAPS = (NextGap(("device",)), NextGap(("device", "hour")))
MEANS = (
    Mean(("ip", "app", "channel"), "hour"),
    Mean(("ip", "app", "os"), "hour"),
    Mean(("ip", "app", "channel"), "day"),
)
OPTIONAL_FEATURES = PREVIOUS_GAPS + DEVICE_GAPS + MEANS

# Columns passed directly to the model as unordered categorical features. `ip` is only a grouping key.
CATEGORIES = (
    "app",
    "device",
    "os",
    "channel",
    "hour",
    "day",
    "minute",
    "second",
    "dayofweek",
)
SHORT_CATEGORIES = ("app", "device", "os", "channel", "hour", "dayofweek")


@dataclass(frozen=True)
class FeatureSet:
    """Model inputs: numeric grouped features followed by categorical columns."""

    features: Sequence[Feature]
    categories: Sequence[str]

    @property
    def predictors(self) -> Predictors:
        """The model's input columns, in order."""
        return Predictors((*names(self.features), *self.categories), self.categories)


ACTIVE = FeatureSet(MODEL_FEATURES, CATEGORIES)

FEATURE_SETS = {
    "active": ACTIVE,
    "short_calendar": FeatureSet(MODEL_FEATURES, SHORT_CATEGORIES),
    "extended": FeatureSet(MODEL_FEATURES + OPTIONAL_FEATURES, CATEGORIES),
}


def get_feature_set_for(predictors: Predictors) -> FeatureSet:
    """Return the standard feature set that matches a saved model's predictors."""
    for feature_set in FEATURE_SETS.values():
        if feature_set.predictors == predictors:
            return feature_set
    raise ValueError(f"the model uses none of the feature sets {list(FEATURE_SETS)}")
