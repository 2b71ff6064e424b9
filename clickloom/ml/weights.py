"""Class weights for handling class imbalance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ClassCounts(NamedTuple):
    """Row counts for the positive (1) and negative (0) classes."""

    positives: int = 0
    negatives: int = 0

    @classmethod
    def of(cls, df: DataFrame, label: str) -> ClassCounts:
        """Count the positive and negative rows in a DataFrame."""
        return cls(
            *df.agg(
                F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)
            ).first()
        )


class ClassWeights(NamedTuple):
    """Per-row weights for the positive (1) and negative (0) classes."""

    positive: float = 1.0
    negative: float = 1.0

    @classmethod
    def balancing(cls, counts: ClassCounts) -> ClassWeights:
        """Upweight the minority class to equalize total class weights. Use unit weights if a class is absent."""
        if not min(counts):
            return cls()
        return cls(max(counts) / counts.positives, max(counts) / counts.negatives)

    def of(self, label: Column) -> Column:
        """Return each row's weight based on its label."""
        return F.when(label == 1, float(self.positive)).otherwise(float(self.negative))
