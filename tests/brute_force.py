"""Brute-force reference implementations of the operators, in plain Python."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence

import pytest
from pyspark.sql import DataFrame

from clickloom.operators.features import Feature


def approx_values(values: Sequence, **tolerance: float) -> list:
    """Wrap floats in `pytest.approx` with the given tolerance; other values are compared exactly."""
    return [
        pytest.approx(value, **tolerance) if isinstance(value, float) else value
        for value in values
    ]


def with_calendar(rows: list[dict]) -> list[dict]:
    """Sort clicks by `row_id` and add the `hour` and `day` of their click time."""
    sorted_rows = sorted(rows, key=lambda row: row["row_id"])
    return [
        {**row, "hour": row["click_time"].hour, "day": row["click_time"].day}
        for row in sorted_rows
    ]


def feature_value(rows: list[dict], index: int, feature: Feature):
    """Compute the expected feature value for `rows[index]`. The rows must already be sorted."""
    row = rows[index]
    if any(row[key] is None for key in feature.keys):
        return None
    preceding, following = (
        [
            other
            for other in candidates
            if all(other[key] == row[key] for key in feature.keys)
        ]
        for candidates in (rows[:index], rows[index + 1 :])
    )
    if feature.kind == "cumcount":
        return len(preceding)
    if feature.kind == "nextClick":
        return _gap(row, following[0], feature) if following else None
    if feature.kind == "prevClick":
        return _gap(preceding[-1], row, feature) if preceding else None
    return expected_group_value([*preceding, row, *following], feature)


def expected_group_value(group: list[dict], feature: Feature):
    """Compute the expected value of an aggregate feature over the rows of one group."""
    if feature.kind == "count":
        return len(group)
    values = [row[feature.value] for row in group if row[feature.value] is not None]
    if feature.kind == "countuniq":
        return len(set(values))
    if feature.kind == "mean":
        return statistics.fmean(values) if values else None
    return float(statistics.variance(values)) if len(values) > 1 else None


def _gap(start_row: dict, end_row: dict, feature: Feature) -> int:
    seconds = math.floor(
        (end_row[feature.value] - start_row[feature.value]).total_seconds()
    )
    return seconds % 86_400 if feature.wrap_day else seconds


def assert_features(
    result: DataFrame, rows: list[dict], features: Sequence[Feature]
) -> None:
    """Assert that `result` has each `row_id` of the sorted `rows` once, with the expected feature values."""
    actual_rows = result.collect()
    assert sorted(row.row_id for row in actual_rows) == sorted(
        row["row_id"] for row in rows
    )
    actual_by_id = {row.row_id: row for row in actual_rows}
    for feature in features:
        expected = [feature_value(rows, index, feature) for index in range(len(rows))]
        actual = [actual_by_id[row["row_id"]][feature.name] for row in rows]
        assert actual == approx_values(expected, rel=1e-9, abs=1e-9), feature.name


def auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs; ties count as half."""
    positives = [score for score, label in zip(scores, labels) if label == 1]
    negatives = [score for score, label in zip(scores, labels) if label == 0]
    if not positives or not negatives:
        return None
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))
