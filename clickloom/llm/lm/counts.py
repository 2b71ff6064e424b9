"""Corpus-wide counts of words, clustering unit bigrams and class n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import (
    mix64,
    lookup_indices,
    spread,
    slice_text_batches,
)
from clickloom.llm.common.words import Words

END = 0
SUFFIX_BYTES = 3
_WORDS_PER_COUNT_BATCH = 4_000_000


@dataclass(frozen=True, eq=False)
class ClusteringUnits:
    """The units assigned to classes: the end-of-text token, each frequent word, and groups of rare words.

    Rare words have too little context to be clustered individually, so they are grouped by a hash of
    their last `SUFFIX_BYTES` bytes. This also assigns a class to out-of-vocabulary words.
    """

    frequent: pa.Array
    suffix_groups: int

    def __len__(self) -> int:
        return 1 + len(self.frequent) + self.suffix_groups

    def of_words(self, words: Words) -> np.ndarray:
        """Return the clustering unit ID of each word."""
        word_bytes = np.frombuffer(words.letters, np.uint8)
        suffixes = np.zeros(len(words), np.int64)
        for offset in range(1, SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8
                | word_bytes[words.offsets[1:] - np.minimum(offset, words.lengths)]
            )
        group_ids = (mix64(suffixes) % np.uint64(self.suffix_groups)).astype(np.int64)
        ranks = lookup_indices(words.strings(), self.frequent)
        return 1 + np.where(ranks >= 0, ranks, len(self.frequent) + group_ids)


def encode_ngrams(
    words: Words, symbols: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each word and each end-of-text token as a single integer.

    `symbols` holds an ID below `base` for each word. Texts are left-padded with `END` tokens.
    """
    text_indices = np.arange(len(words.counts))
    starts = words.bounds[:-1] + (text_indices + 1) * order
    padded = np.full(len(words) + (len(text_indices) + 1) * order, END, np.int64)
    padded[spread(starts, words.counts)] = symbols
    token_positions = spread(starts, words.counts + 1)
    return sum(padded[token_positions - lag] * base**lag for lag in range(order))


def count_words(texts: DataFrame) -> DataFrame:
    """Return (word, count) for each distinct word."""

    def build_count_batch(word_arrays: list[pa.Array]) -> pa.RecordBatch:
        value_counts = pc.value_counts(pa.chunked_array(word_arrays, pa.string()))
        return pa.record_batch(
            {
                "word": value_counts.field("values"),
                "count": value_counts.field("counts"),
            }
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(Words(batch["text"]).strings())
            if sum(map(len, buffer)) >= _WORDS_PER_COUNT_BATCH:
                yield build_count_batch(buffer)
                buffer = []
        yield build_count_batch(buffer)

    partial_counts = texts.mapInArrow(count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def count_ngrams(
    texts: DataFrame,
    units: ClusteringUnits,
    symbol_ids: np.ndarray,
    base: int,
    order: int,
) -> np.ndarray:
    """Count symbol n-grams into a dense table of `base ** order` cells. `symbol_ids` maps units to symbols.

    The table size depends only on the settings, not on the corpus. Each task fills a local table and
    emits its non-zero rows, which are then summed by row index.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in slice_text_batches(batches):
            table = np.zeros(base**order, np.int64) if table is None else table
            words = Words(batch["text"])
            np.add.at(
                table,
                encode_ngrams(words, symbol_ids[units.of_words(words)], base, order),
                1,
            )
        if table is not None:
            yield _to_record_batch(
                {
                    index: row
                    for index, row in enumerate(table.reshape(base, -1))
                    if row.any()
                }
            )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for index, row in _iter_count_rows(batches):
            rows[index] = rows.get(index, 0) + row
        if rows:
            yield _to_record_batch(rows)

    schema = "first long, counts binary"
    totals = (
        texts.mapInArrow(count_partition, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
    )
    table = np.zeros((base, base ** (order - 1)))
    for index, row in _iter_count_rows(totals.toArrow().to_batches()):
        table[index] = row
    return table.reshape((base,) * order)


def _to_record_batch(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"first": list(rows), "counts": [row.tobytes() for row in rows.values()]}
    )


def _iter_count_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for index, counts in zip(batch["first"].to_pylist(), batch["counts"]):
            yield index, np.frombuffer(counts.as_buffer(), np.int64)
