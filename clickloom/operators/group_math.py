"""Executor-side feature computation for one partition, after Spark has co-located each group's rows.

This module is pickled by value and imports nothing from the package, so executors need only NumPy
and Arrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Temporary columns.
ORDER = "_order"  # Integer sort key within a group.
# A carry row holds its feature index and one of the two values; data rows hold nulls. As a single struct,
# these would take Spark longer to serialize than all other columns combined.
CARRY_COLUMN_TYPES = {"_feature": "int", "_whole": "bigint", "_fraction": "double"}

MICROS_PER_SECOND = 1_000_000
ROWS_PER_BATCH = 8192


class FeatureSpec(NamedTuple):
    """A serializable feature definition. Gaps are taken modulo `period` seconds, if set."""

    name: str
    kind: str
    keys: tuple[str, ...]
    value: str | None
    period: int | None


class NullableArray(NamedTuple):
    """A numeric array with a validity mask."""

    numbers: np.ndarray
    known: np.ndarray

    def take(self, indices: np.ndarray) -> NullableArray:
        """Return the values at the given indices."""
        return NullableArray(self.numbers.take(indices), self.known.take(indices))

    def put(self, indices: np.ndarray, values: NullableArray) -> None:
        """Replace the values at the given indices."""
        self.numbers[indices], self.known[indices] = values


class GroupIndex(NamedTuple):
    """The zero-based group ID of each row, and the number of groups."""

    of_row: np.ndarray
    size: int


def featured_batches(
    batches: Iterable[pa.RecordBatch],
    kept: Sequence[str],
    anchor: Sequence[str],
    recipes: Sequence[FeatureSpec],
) -> Iterator[pa.RecordBatch]:
    """Yield the `kept` columns plus the features for a partition's data rows, clustered by `anchor`."""
    batches = list(filter(len, batches))
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    del batches
    evaluator = _PartitionEvaluator(table)
    order = evaluator.in_order(anchor)
    result = table.select(kept)
    for feature_index, spec in enumerate(recipes):
        result = result.append_column(spec.name, evaluator.feature(feature_index, spec))
    del evaluator
    for start in range(0, len(order), ROWS_PER_BATCH):
        yield from result.take(order[start : start + ROWS_PER_BATCH]).to_batches()


class _PartitionEvaluator:
    """Evaluates features on one partition's data and carry rows, caching group IDs and sort order per key set."""

    def __init__(self, table: pa.Table):
        self._table = table
        self._groups = {frozenset(): GroupIndex(np.zeros(len(table), np.int32), 1)}
        self._orders: dict[frozenset[str], np.ndarray] = {}
        is_carry_row = table["_feature"].is_valid().to_numpy()
        self._real = np.flatnonzero(~is_carry_row)
        self._stand_ins = np.flatnonzero(is_carry_row)
        self._carried = [
            _to_nullable_array(table[name]).take(self._stand_ins)
            for name in CARRY_COLUMN_TYPES
        ]

    def feature(self, feature_index: int, spec: FeatureSpec) -> pa.Array:
        """Compute the feature for every row, returning null where any key is null."""
        groups = self._groups_by(spec.keys)
        feature_indices, long_values, double_values = self._carried
        carry_indices = np.flatnonzero(feature_indices.numbers == feature_index)
        carry_values = (
            double_values if spec.kind in ("mean", "var") else long_values
        ).take(carry_indices)
        is_aggregate = spec.kind in ("count", "countuniq", "mean", "var")
        by_group = (
            self._totals(spec, groups) if is_aggregate else _null_array(groups.size)
        )
        by_group.put(groups.of_row[self._stand_ins[carry_indices]], carry_values)
        values, is_valid = (
            by_group.take(groups.of_row)
            if is_aggregate
            else self._sequence(spec, groups, by_group)
        )
        for key in spec.keys:
            if self._table[key].null_count:
                is_valid &= self._table[key].is_valid().to_numpy()
        buffers = [
            pa.py_buffer(np.packbits(is_valid, bitorder="little")),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(
            pa.from_numpy_dtype(values.dtype), len(values), buffers
        )

    def in_order(self, keys: Sequence[str]) -> np.ndarray:
        """Return the data row indices, sorted by group ID and then by sort key."""
        if frozenset(keys) not in self._orders:
            group_ids = self._groups_by(keys).of_row.take(self._order).astype(np.int64)
            ranks = np.sort(group_ids << 32 | np.arange(len(group_ids))) & (2**32 - 1)
            self._orders[frozenset(keys)] = self._order.take(ranks)
        return self._orders[frozenset(keys)]

    @cached_property
    def _order(self) -> np.ndarray:
        if ORDER not in self._table.column_names:
            return self._real
        return self._real[
            np.lexsort(_to_nullable_array(self._table[ORDER]).take(self._real))
        ]

    def _groups_by(self, keys: Sequence[str]) -> GroupIndex:
        """Assign group IDs, starting from the largest cached subset of `keys`. Null counts as a key value."""
        key_set = frozenset(keys)
        if len(key_set) == 1 and key_set not in self._groups:
            self._groups[key_set] = _factorize(self._table[keys[0]].combine_chunks())
        while key_set not in self._groups:
            subset = max(
                (cached for cached in self._groups if cached < key_set), key=len
            )
            key = next(key for key in keys if key not in subset)
            codes = self._groups_by([key])
            combined_codes = (
                self._groups[subset].of_row.astype(np.int64) * codes.size + codes.of_row
            )
            self._groups[subset | {key}] = _factorize(pa.array(combined_codes))
        return self._groups[key_set]

    def _totals(self, spec: FeatureSpec, groups: GroupIndex) -> NullableArray:
        """Aggregate each group. Only correct for complete groups; chunks get their value from a carry row."""
        all_valid = np.ones(groups.size, bool)
        if spec.kind == "count":
            return NullableArray(
                np.bincount(groups.of_row, minlength=groups.size), all_valid
            )
        column = self._table[spec.value]
        is_valid = column.is_valid().to_numpy()
        group_ids = groups.of_row[is_valid]
        if spec.kind == "countuniq":
            subgroups = self._groups_by([*spec.keys, spec.value])
            parent_ids = np.full(subgroups.size, -1)
            parent_ids[subgroups.of_row[is_valid]] = group_ids
            return NullableArray(
                np.bincount(parent_ids[parent_ids >= 0], minlength=groups.size),
                all_valid,
            )

        values = column.drop_null().to_numpy().astype(float)
        counts = np.bincount(group_ids, None, groups.size)
        if spec.kind == "mean":
            return NullableArray(
                np.bincount(group_ids, values, groups.size) / counts.clip(min=1),
                counts > 0,
            )
        # Shift each group by one of its own values to avoid losing precision when summing large numbers.
        shift = np.zeros(groups.size)
        shift[group_ids] = values
        values -= shift.take(group_ids)
        values -= (
            np.bincount(group_ids, values, groups.size) / counts.clip(min=1)
        ).take(group_ids)
        return NullableArray(
            np.bincount(group_ids, values**2, groups.size) / (counts - 1).clip(min=1),
            counts > 1,
        )

    def _sequence(
        self, spec: FeatureSpec, groups: GroupIndex, carry_values: NullableArray
    ) -> NullableArray:
        """Compute each row's running count or gap. `carry_values` holds each group's state from other chunks."""
        order = self.in_order(spec.keys)
        looks_ahead = spec.kind == "nextClick"
        if looks_ahead:
            order = order[::-1]
        group_ids = groups.of_row.take(order)
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        boundary_values = carry_values.take(group_ids[starts])
        if spec.kind == "cumcount":
            offsets = np.repeat(
                boundary_values.numbers - starts, np.diff(starts, append=len(order))
            )
            ordered_result = NullableArray(
                np.arange(len(order)) + offsets, np.ones(len(order), bool)
            )
        else:
            times = _to_nullable_array(self._table[spec.value].cast(pa.int64())).take(
                order
            )
            adjacent_times = NullableArray(*(np.roll(array, 1) for array in times))
            adjacent_times.put(starts, boundary_values)
            start, end = (
                (times, adjacent_times) if looks_ahead else (adjacent_times, times)
            )
            seconds = (end.numbers - start.numbers) // MICROS_PER_SECOND
            if spec.period:
                seconds = (seconds % spec.period).astype(np.float32)
            ordered_result = NullableArray(seconds, start.known & end.known)
        by_row = _null_array(len(self._table), ordered_result.numbers.dtype)
        by_row.put(order, ordered_result)
        return by_row


def _factorize(values: pa.Array) -> GroupIndex:
    encoded = values.dictionary_encode(null_encoding="encode")
    return GroupIndex(encoded.indices.to_numpy(), len(encoded.dictionary))


def _to_nullable_array(column: pa.ChunkedArray) -> NullableArray:
    return NullableArray(column.fill_null(0).to_numpy(), column.is_valid().to_numpy())


def _null_array(size: int, dtype: np.dtype = np.int64) -> NullableArray:
    return NullableArray(np.zeros(size, dtype), np.zeros(size, bool))
