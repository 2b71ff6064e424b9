"""Select and number rows by position, without a single-partition global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.features import RunningCount
from clickloom.operators.grouped import add_features
from clickloom.runtime.scratch import materialize

HISTOGRAM_BITS = 12


class RowOrder:
    """Translates zero-based row positions into predicates on a unique integer column that may have gaps.

    The predicates compare the column with literals, so they are pushed down to the Parquet scan.
    """

    def __init__(self, df: DataFrame, column: str = "row_id"):
        self._column = column
        self._ids = df.select(column)
        self.size, self._least, self._greatest = self._ids.agg(*self._extent()).first()

    def before(self, position: int) -> Column:
        """Return a predicate matching the first `position` rows."""
        if position <= 0 or position >= self.size:
            return F.lit(position > 0)
        return F.col(self._column) < self.id_at(position)

    def between(self, skip: int, take: int | None = None) -> Column:
        """Return a predicate matching `take` rows from offset `skip`, or all remaining rows if `take` is None."""
        return ~self.before(skip) & self.before(
            self.size if take is None else skip + take
        )

    def id_at(self, position: int) -> int:
        """Return the id of the row at `position`.

        Each pass builds a histogram of the ids with a few thousand equal-width buckets and narrows the
        search to the bucket containing the position, until few enough ids remain to sort.
        """
        if not 0 <= position < self.size:
            raise IndexError(f"no position {position} among {self.size} rows")
        ids_df = self._ids
        row_count = self.size
        min_id = self._least
        max_id = self._greatest
        while row_count > 2**HISTOGRAM_BITS and min_id < max_id:
            shift = max(0, (max_id - min_id).bit_length() - HISTOGRAM_BITS)
            histogram_df = ids_df.groupBy(F.shiftright(self._column, shift)).agg(
                *self._extent()
            )
            for _, row_count, min_id, max_id in sorted(histogram_df.collect()):
                if position < row_count:
                    ids_df = self._ids.filter(
                        F.col(self._column).between(min_id, max_id)
                    )
                    break
                position -= row_count
        if min_id == max_id:
            return min_id
        return ids_df.orderBy(self._column).offset(position).first()[0]

    def _extent(self) -> list[Column]:
        return [F.count("*"), F.min(self._column), F.max(self._column)]


def with_position(
    df: DataFrame, name: str, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add a consecutive, zero-based row number in the given order."""
    return add_features(df, [RunningCount((), order_by[0], alias=name)], order_by)


def head(df: DataFrame, count: int, column: str = "row_id") -> DataFrame:
    """Return the first `count` rows by a unique integer column."""
    return df.filter(RowOrder(df, column).before(count))


def with_tiebreaker(df: DataFrame, name: str) -> DataFrame:
    """Add a unique id column so that even duplicate rows can be split across chunks.

    The result is materialized because the ids must be stable across reads.
    """
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))
