"""Exact AUC over an RDD of score arrays, using the same algorithm as `metrics.roc_auc`.

Equal scores are aggregated map-side, then shuffled by range as array slices instead of individual rows.
The module is pickled by value and imports nothing from this package, so executors need only NumPy.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of scores a task sorts at once, both before and after the shuffle.
SCORES_PER_SORT = 2**20

# Sampling only determines the range boundaries and does not affect the result.
SAMPLES_PER_RANGE = 64


class Scores(NamedTuple):
    """A batch of scores with the same dataset split and label."""

    split_name: str
    label: int
    values: np.ndarray


class ScoreCounts(NamedTuple):
    """Aggregated `Scores`: the distinct values in ascending order and their row counts."""

    split_name: str
    label: int
    values: np.ndarray
    counts: np.ndarray


def auc_by_set(scores_rdd: RDD[Scores]) -> dict[str, float]:
    """Compute ROC AUC for each dataset split that contains both classes, counting ties as 0.5."""
    counts_rdd = scores_rdd.mapPartitions(_count_scores).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        bounds = np.sort(counts_rdd.flatMap(_sample_scores).collect())[
            SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
        ]
        by_range = counts_rdd.flatMap(partial(_split_by_range, cuts=bounds)).groupByKey(
            len(bounds) + 1, itemgetter(0)
        )
        range_stats = by_range.mapValues(_count_pairs).collect()
    finally:
        counts_rdd.unpersist()
    positives = Counter()
    negatives = Counter()
    concordant = Counter()
    for (_, name), (range_positives, range_negatives, range_concordant) in sorted(
        range_stats
    ):
        concordant[name] += range_concordant + range_positives * negatives[name]
        positives[name] += range_positives
        negatives[name] += range_negatives
    return {
        name: concordant[name] / pairs
        for name in sorted(concordant)
        if (pairs := positives[name] * negatives[name])
    }


def _count_scores(batches: Iterable[Scores]) -> Iterator[ScoreCounts]:
    buffers = defaultdict(list)
    buffer_sizes = Counter()

    def flush_buffer(key: tuple[str, int]) -> ScoreCounts:
        del buffer_sizes[key]
        return ScoreCounts(
            *key, *np.unique(np.concatenate(buffers.pop(key)), return_counts=True)
        )

    for split_name, label, values in batches:
        buffers[split_name, label].append(values)
        buffer_sizes[split_name, label] += len(values)
        if buffer_sizes[split_name, label] >= SCORES_PER_SORT:
            yield flush_buffer((split_name, label))
    yield from map(flush_buffer, list(buffers))


def _sample_scores(tally: ScoreCounts) -> list[float]:
    sample_size = math.ceil(len(tally.values) * SAMPLES_PER_RANGE / SCORES_PER_SORT)
    return (
        np.random.default_rng(len(tally.values))
        .choice(tally.values, sample_size)
        .tolist()
    )


def _split_by_range(
    tally: ScoreCounts, cuts: np.ndarray
) -> Iterator[tuple[tuple[int, str], ScoreCounts]]:
    """Split score counts at the range boundaries, yielding non-empty slices keyed by (range ID, split name)."""
    split_indices = np.searchsorted(tally.values, cuts)
    slices = zip(
        np.split(tally.values, split_indices), np.split(tally.counts, split_indices)
    )
    for range_id, (values, counts) in enumerate(slices):
        if len(values):
            yield (range_id, tally.split_name), tally._replace(
                values=values, counts=counts
            )


def _count_pairs(tallies: Iterable[ScoreCounts]) -> tuple[int, int, float]:
    """Count the positives, negatives and concordant pairs in one range, with ties counted as 0.5."""
    columns = (
        (batch.values, batch.counts, np.full(len(batch.values), batch.label == 1))
        for batch in tallies
    )
    values, counts, is_positive = map(np.concatenate, zip(*columns))
    negative_indices = np.flatnonzero(~is_positive)
    negative_indices = negative_indices[values[negative_indices].argsort()]
    cum_negatives = np.concatenate([[0], counts[negative_indices].cumsum()])
    search_negatives = partial(
        np.searchsorted, values[negative_indices], values[is_positive]
    )
    negatives_below = (
        cum_negatives[search_negatives("left")]
        + cum_negatives[search_negatives("right")]
    ) / 2
    return (
        int(counts[is_positive].sum()),
        int(cum_negatives[-1]),
        float((counts[is_positive] * negatives_below).sum()),
    )
