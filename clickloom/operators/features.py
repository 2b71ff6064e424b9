"""Definitions of per-row features computed over groups of rows.

Each definition is a small immutable object that names its output column and supplies the expressions
`add_features` uses to build a query plan. A row with a null key belongs to no group, so all features
grouped by that key are null for that row.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from typing import ClassVar, TypeVar

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.functions.numbers import nan_as_null, cast_with_wraparound
from clickloom.functions.times import seconds_between, since_epoch, seconds_within_day


@dataclass(frozen=True)
class Feature(ABC):
    """A feature computed over rows grouped by `keys`, usually from a single `value` column.

    `out_type` is any type accepted by `cast_with_wraparound`, such as 'uint16' or 'float32'. If omitted,
    the output keeps a type wide enough for all values.
    """

    keys: Sequence[str]
    value: str | None = None
    _: KW_ONLY
    alias: str | None = None
    out_type: str | None = None

    kind: ClassVar[str]
    names_value: ClassVar[bool] = True

    def __post_init__(self):
        keys = (self.keys,) if isinstance(self.keys, str) else tuple(self.keys)
        if len(set(keys)) < len(keys):
            raise ValueError(f"a key is repeated in {keys}")
        if self.names_value and self.value is None:
            raise ValueError(f"a {self.kind} feature needs a value column")
        object.__setattr__(self, "keys", keys)

    @property
    def name(self) -> str:
        """The output column name: `alias` if set, otherwise `<keys>_<kind>` or `<keys>_by_<value>_<kind>`."""
        value_parts = ("by", self.value) if self.names_value else ()
        return self.alias or "_".join((*self.keys, *value_parts, self.kind))

    @property
    def columns(self) -> tuple[str, ...]:
        """The input columns that the feature depends on."""
        return (
            self.keys if self.value in (None, *self.keys) else (*self.keys, self.value)
        )

    def output(self, value: Column | None = None) -> Column:
        """Cast `value` (default: the feature's column) to `out_type`, if set, and alias it to the feature name."""
        value = F.col(self.name) if value is None else value
        return (
            cast_with_wraparound(value, self.out_type) if self.out_type else value
        ).alias(self.name)

    def typed(self: AnyFeature, out_type: str | None) -> AnyFeature:
        """Return a copy of the feature with the given output type."""
        return replace(self, out_type=out_type)


class GroupFeature(Feature):
    """A group-level aggregate, repeated on every row of the group."""

    @abstractmethod
    def aggregate(self) -> Column:
        """Return the aggregate expression that computes the group's value."""


class Count(GroupFeature):
    """The number of rows in the group."""

    kind = "count"
    names_value = False

    def aggregate(self) -> Column:
        return F.count("*")


class DistinctCount(GroupFeature):
    """The exact number of distinct non-null values in the group."""

    kind = "countuniq"

    def aggregate(self) -> Column:
        return F.count_distinct(self.value)


class Mean(GroupFeature):
    """The mean of the group's values, ignoring nulls and NaN."""

    kind = "mean"

    def aggregate(self) -> Column:
        return F.avg(nan_as_null(F.col(self.value)))


class Variance(GroupFeature):
    """The sample variance of the group's values, ignoring nulls and NaN; null for fewer than two values."""

    kind = "var"

    def aggregate(self) -> Column:
        return F.var_samp(nan_as_null(F.col(self.value)))


class SequenceFeature(Feature):
    """A feature that depends on the row's position within its ordered group.

    Hot groups are split into consecutive chunks that are processed independently. `summary` aggregates
    a chunk to one value, and `carry` combines the other chunks' summaries into the operand of a single
    synthetic carry row. That row is prepended to the chunk, or appended if the feature looks ahead.
    """

    looks_ahead: ClassVar[bool] = False

    @property
    def operand_name(self) -> str:
        """The column name for `operand`, shared by all features with the same operand."""
        return f"_value_{self.value}"

    def operand(self) -> Column:
        """Return the per-row input to the window function."""
        return F.col(self.value)

    @abstractmethod
    def over(self, operand: Column, window: WindowSpec) -> Column:
        """Compute the feature over an ordered window of the group's rows."""

    @abstractmethod
    def summary(self, operand: Column, place: Column) -> Column:
        """Aggregate one chunk, using `place` as the sort key."""

    @abstractmethod
    def carry(self, summary: Column, chunk_window: WindowSpec) -> Column:
        """Compute a chunk's carry value over an ordered window of the group's chunk summaries."""


class NextValue(SequenceFeature):
    """The value on the group's next row; null on its last row."""

    kind = "next"
    looks_ahead = True

    def over(self, operand: Column, window: WindowSpec) -> Column:
        return F.lead(operand).over(window)

    def summary(self, operand: Column, place: Column) -> Column:
        return F.min_by(operand, place)

    def carry(self, summary: Column, chunk_window: WindowSpec) -> Column:
        return F.lead(summary).over(chunk_window)


class PreviousValue(SequenceFeature):
    """The value on the group's previous row; null on its first row."""

    kind = "previous"

    def over(self, operand: Column, window: WindowSpec) -> Column:
        return F.lag(operand).over(window)

    def summary(self, operand: Column, place: Column) -> Column:
        return F.max_by(operand, place)

    def carry(self, summary: Column, chunk_window: WindowSpec) -> Column:
        return F.lag(summary).over(chunk_window)


@dataclass(frozen=True)
class Gap(SequenceFeature):
    """Whole seconds between consecutive rows; `value` names the timestamp column.

    If `wrap_day` is set, the gap is a float taken modulo one day, as the models expect.
    Otherwise it is the signed elapsed time as a bigint.
    """

    value: str = "click_time"
    _: KW_ONLY
    wrap_day: bool = True

    names_value = False

    @property
    def operand_name(self) -> str:
        return f"_since_epoch_{self.value}"

    def operand(self) -> Column:
        return since_epoch(F.col(self.value))

    def between(self, start: Column, end: Column) -> Column:
        """Return the gap from `start` to `end` in seconds."""
        seconds = seconds_between(start, end)
        return seconds_within_day(seconds).cast("float") if self.wrap_day else seconds


class NextGap(Gap, NextValue):
    """Seconds to the group's next row; null on its last row."""

    kind = "nextClick"

    def over(self, operand: Column, window: WindowSpec) -> Column:
        return self.between(operand, super().over(operand, window))


class PreviousGap(Gap, PreviousValue):
    """Seconds since the group's previous row; null on its first row."""

    kind = "prevClick"

    def over(self, operand: Column, window: WindowSpec) -> Column:
        return self.between(super().over(operand, window), operand)


class RunningSum(SequenceFeature):
    """The cumulative sum of the value within the group, including the current row."""

    kind = "cumsum"

    def over(self, operand: Column, window: WindowSpec) -> Column:
        return F.sum(operand).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, operand: Column, place: Column) -> Column:
        return F.sum(operand)

    def carry(self, summary: Column, chunk_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class RunningCount(RunningSum):
    """The zero-based row number within the group. `value` only affects the output column name."""

    kind = "cumcount"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys

    @property
    def operand_name(self) -> str:
        return "_one"

    def operand(self) -> Column:
        return F.lit(1).cast("bigint")

    def over(self, operand: Column, window: WindowSpec) -> Column:
        return super().over(operand, window) - 1


AnyFeature = TypeVar("AnyFeature", bound=Feature)


def names(features: Iterable[Feature]) -> list[str]:
    """Return the features' output column names, in order."""
    return [feature.name for feature in features]


def required_columns(
    features: Iterable[Feature], extra_columns: Sequence[str] = ()
) -> list[str]:
    """Return `extra_columns` followed by the features' input columns, deduplicated."""
    return list(
        dict.fromkeys(
            [
                *extra_columns,
                *(column for feature in features for column in feature.columns),
            ]
        )
    )


def filter_by_kind(
    features: Iterable[Feature], kind: type[AnyFeature]
) -> list[AnyFeature]:
    """Return the features that are instances of `kind`, in order."""
    return [feature for feature in features if isinstance(feature, kind)]
