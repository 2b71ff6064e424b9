"""Encode predictors as small integer codes: categorical by frequency rank, numeric by quantile bin."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.numbers import nan_as_null
from clickloom.ml.predictors import Predictors
from clickloom.operators.reshape import melt
from clickloom.runtime import files
from clickloom.runtime.parallel import run_concurrently

CODES_PER_WORD = 8

# Bin edges are quantiles rounded up at this many significant digits, so values that differ only by
# floating-point error (such as variances summed in a different order) share a bin.
EDGE_DIGITS = 12

# Non-negative integers below this limit, which covers most counts, use a lookup table instead of binary search.
LISTED_NUMBERS = 2**12


@dataclass(frozen=True)
class Vocabularies:
    """The most frequent values of each integer id column. A value's index is its code."""

    values: dict[str, list[int]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], size: int) -> Vocabularies:
        """Keep each column's `size` most frequent non-null values, breaking ties by the smaller value."""
        values: dict[str, list[int]] = {column: [] for column in columns}
        if not columns:
            return cls(values)
        counts_df = (
            melt(df, columns, value_type="bigint")
            .dropna()
            .groupBy("feature_index", "value")
            .count()
        )
        # Spark applies the limit in every task before the shuffle, so no task processes an entire column.
        rank = F.row_number().over(
            Window.partitionBy("feature_index").orderBy(F.desc("count"), "value")
        )
        top_values_df = counts_df.select(
            "feature_index", rank.alias("rank"), "value"
        ).filter(F.col("rank") <= size)
        for index, _, value in sorted(top_values_df.collect()):
            values[columns[index]].append(value)
        return cls(values)

    def code(self, column: str, other: int) -> Column:
        """Return the zero-based code of the column's value, or `other` for rare, unseen and null values."""
        vocabulary = F.from_json(
            F.lit(json.dumps(self.values[column])), "array<bigint>"
        )
        position = F.nullifzero(
            F.array_position(vocabulary, F.col(column).cast("bigint"))
        )
        return F.coalesce(position - 1, F.lit(other)).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabularies to a new JSON file."""
        files.write_json(spark, path, self.values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabularies:
        """Load vocabularies from a JSON file written by `save`."""
        return cls(files.read_json(spark, path))


@dataclass(frozen=True)
class Binning:
    """Maps predictor values to the codes that trees split on. Fitted once per model.

    Numeric codes increase with the value, with 0 reserved for missing values. A categorical code is the
    value's vocabulary index, and all out-of-vocabulary values share the code after the last index.
    """

    edges: dict[str, list[float]]
    vocabularies: dict[str, list[int]]

    @classmethod
    def fit(
        cls, df: DataFrame, sample_df: DataFrame, predictors: Predictors, bins: int
    ) -> Binning:
        """Fit at most `bins` codes per predictor, using `df` for category counts and `sample_df` for quantiles."""
        edges, vocabularies = run_concurrently(
            df.sparkSession,
            [
                lambda: _compute_quantile_edges(
                    sample_df, predictors.numeric, bins - 1
                ),
                lambda: Vocabularies.fit(df, predictors.categorical, bins - 1),
            ],
        )
        return cls(edges, vocabularies.values)

    @property
    def code_counts(self) -> dict[str, int]:
        """The number of codes for each predictor."""
        numeric = {name: len(edges) + 2 for name, edges in self.edges.items()}
        return numeric | {
            name: len(values) + 1 for name, values in self.vocabularies.items()
        }

    @property
    def slots(self) -> dict[str, int]:
        """The byte offset of each predictor within a row's packed codes."""
        return {
            name: slot for slot, name in enumerate([*self.edges, *self.vocabularies])
        }

    @property
    def bytes_per_row(self) -> int:
        """The size of a row's packed codes in bytes, padded to whole 64-bit words."""
        return math.ceil(len(self.slots) / CODES_PER_WORD) * CODES_PER_WORD

    def codes(self) -> Column:
        """Pack each row's one-byte codes into an array of bigints that is cheap to cache and transfer.

        With a few dozen predictors, built-in expressions generate a method too large for the JVM
        to compile, so the lookups run in an Arrow UDF. It requires only NumPy and Arrow on executors.
        """
        encoder = self.encoder()

        @F.arrow_udf("array<bigint>")
        def encode(*columns: pa.Array) -> pa.Array:
            packed = encoder(columns).view("<i8")
            return pa.ListArray.from_arrays(
                np.arange(0, packed.size + 1, packed.shape[1]), packed.ravel()
            )

        return encode(*self.inputs())

    def inputs(self) -> list[Column]:
        """Return the predictor columns in the order and types that `encoder` expects."""
        numeric_columns = (F.col(name).cast("double") for name in self.edges)
        return [
            *numeric_columns,
            *(F.col(name).cast("bigint") for name in self.vocabularies),
        ]

    def encoder(self) -> Callable[[Sequence[pa.Array]], np.ndarray]:
        """Return an executor-side function that encodes a batch of `inputs` as `bytes_per_row` codes per row."""
        all_edges = [np.array(edges) for edges in self.edges.values()]
        vocabularies = [
            pa.array(vocabulary, pa.int64())
            for vocabulary in self.vocabularies.values()
        ]
        width = self.bytes_per_row
        lookup_tables = [
            (1 + np.searchsorted(edges, range(LISTED_NUMBERS))).astype(np.uint8)
            for edges in all_edges
        ]

        def encode(columns: Sequence[pa.Array]) -> np.ndarray:
            codes = np.zeros((len(columns[0]), width), dtype=np.uint8)
            for slot, edges in enumerate(all_edges):
                values = columns[slot].to_numpy(zero_copy_only=False)
                lookup_keys = np.fmin(np.fmax(values, 0), LISTED_NUMBERS - 1).astype(
                    np.intp
                )
                bin_codes = lookup_tables[slot].take(lookup_keys)
                miss_indices = np.flatnonzero(lookup_keys != values)
                miss_values = values.take(miss_indices)
                bin_codes[miss_indices] = np.where(
                    np.isnan(miss_values), 0, 1 + np.searchsorted(edges, miss_values)
                )
                codes[:, slot] = bin_codes
            for slot, vocabulary in enumerate(vocabularies, start=len(all_edges)):
                codes[:, slot] = (
                    pc.index_in(columns[slot], vocabulary)
                    .fill_null(len(vocabulary))
                    .to_numpy()
                )
            return codes

        return encode

    def code_of(self, name: str, codes: Column) -> Column:
        """Extract one predictor's code from a row's packed `codes`."""
        word_index, byte_index = divmod(self.slots[name], CODES_PER_WORD)
        return F.shiftright(codes[word_index], 8 * byte_index).bitwiseAND(0xFF)

    def bin_of(self, name: str) -> Column:
        """Compute the code of one numeric predictor using built-in expressions."""
        value = nan_as_null(F.col(name))
        edges = F.from_json(F.lit(json.dumps(self.edges[name])), "array<double>")
        return F.when(value.isNull(), 0).otherwise(
            1 + F.size(F.filter(edges, lambda edge: edge < value))
        )


def _compute_quantile_edges(
    sample_df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute edges that split each column into at most `bins` bins of roughly equal frequency.

    The sample is small enough for exact quantiles, which do not depend on its partitioning.
    """
    edges: dict[str, list[float]] = {name: [] for name in columns}
    if not columns:
        return edges
    counts_df = (
        melt(sample_df, columns)
        .filter(F.abs("value") < math.inf)
        .groupBy("feature_index", "value")
        .count()
    )
    quantiles = F.percentile(
        "value", [i / bins for i in range(1, bins)], F.col("count")
    )
    for index, values in counts_df.groupBy("feature_index").agg(quantiles).collect():
        rounded = {float(f"{value:.{EDGE_DIGITS}g}") for value in values}
        edges[columns[index]] = [
            value + abs(value) * 10 ** (1 - EDGE_DIGITS) for value in sorted(rounded)
        ]
    return edges
