"""Split labelled clicks by position. The latest form the validation set, since scoring also uses later clicks."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.positions import RowOrder
from clickloom.plans.click_log import is_labelled

# Default proportions, expressed as row counts of the full labelled log. The holdout is at the end of
# the log; the working range is a large contiguous slice used for partial runs.
FULL_LOG_ROWS = 184_903_890
HOLDOUT_FRACTION = Fraction(20_000_000, FULL_LOG_ROWS)
WORKING_RANGE_SKIP = Fraction(74_903_889, FULL_LOG_ROWS)
WORKING_RANGE_TAKE = Fraction(100_000_000, FULL_LOG_ROWS)


class RowRange(NamedTuple):
    """A range of `take` rows starting at offset `skip`, or all remaining rows if `take` is None."""

    skip: int = 0
    take: int | None = None

    @classmethod
    def working_range(cls, row_count: int) -> RowRange:
        """Return the standard working range for a log of `row_count` rows."""
        return cls(
            int(row_count * WORKING_RANGE_SKIP), int(row_count * WORKING_RANGE_TAKE)
        )

    def scope(self, row_count: int) -> str:
        """Return the feature store scope for this range: `<start>_<end>`."""
        end = row_count if self.take is None else min(row_count, self.skip + self.take)
        return f"{min(self.skip, end)}_{end}"


def holdout(labelled_df: DataFrame, valid_rows: int | None = None) -> Column:
    """Return a column that is 'valid' for the last `valid_rows` rows by `row_id` and 'train' otherwise.

    By default the holdout is `HOLDOUT_FRACTION` of the rows, rounded down.
    """
    order = RowOrder(labelled_df)
    if valid_rows is None:
        valid_rows = int(order.size * HOLDOUT_FRACTION)
    return F.when(order.before(order.size - valid_rows), "train").otherwise("valid")


def split_name(labelled_df: DataFrame, valid_rows: int | None = None) -> Column:
    """Return the split column for a log containing `labelled_df`: 'train' or 'valid' if labelled, else 'test'."""
    return F.when(is_labelled(), holdout(labelled_df, valid_rows)).otherwise("test")


class DatasetSplits:
    """The train, validation and test sets in one table, partitioned by split so each can be read separately."""

    def __init__(self, df: DataFrame):
        self.all = df

    @classmethod
    def write(cls, df: DataFrame, path: str) -> DatasetSplits:
        """Write `df` to a new path, partitioned by its `split_name` column."""
        df.write.partitionBy("split_name").parquet(path)
        return cls(df.sparkSession.read.schema(df.schema).parquet(path))

    @property
    def train(self) -> DataFrame:
        """The labelled clicks before the holdout."""
        return self._only("train")

    @property
    def valid(self) -> DataFrame:
        """The labelled clicks held out for validation."""
        return self._only("valid")

    @property
    def test(self) -> DataFrame:
        """The unlabelled clicks."""
        return self._only("test")

    @property
    def labelled(self) -> DataFrame:
        """The train and validation sets combined, for refitting."""
        return self._only("train", "valid")

    def sizes(self) -> dict[str, int]:
        """Return the row count of each split."""
        return {"train": 0, "valid": 0, "test": 0} | dict(
            self.all.groupBy("split_name").count().collect()
        )

    def _only(self, *split_names: str) -> DataFrame:
        return self.all.filter(F.col("split_name").isin(*split_names))
