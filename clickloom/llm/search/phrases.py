"""Find phrases in a positional index by intersecting offset-adjusted postings, rarest term first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import (
    bounded_ranges,
    sizes_to_offsets,
    lookup_indices,
    spread,
    count_by_key,
)
from clickloom.llm.common.documents import text_or_empty
from clickloom.llm.search.index import POSITION_BITS, tokenize_for_index
from clickloom.runtime.scratch import materialize

QUERY_BLOCK_BYTES = 2 << 20
_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_MASK = (1 << POSITION_BITS) - 1
_MATCH_SCHEMA = "segment long, slot int, item_id string, start long, stop long"


def find_phrases(
    index_df: DataFrame,
    items_df: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search the indexed documents for sliding windows of the items in `items_df` (item_id, text).

    A window is `window_words` consecutive words of an item. A shorter item forms a single window, and
    an item with no words has none. With `slop` 0 the phrase must match exactly. Otherwise its words
    must appear in order, with at most `slop` other words between the first and the last.

    Returns (segment, slot, item_id, start, stop): the document's location in the index, the item id as
    a string, and the matched word range [start, stop). Overlapping matches of one item are merged.

    Items are sent to tasks in blocks of about `block_bytes`, and each block scans the index once.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slop not negative")
    items_df = items_df.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    num_blocks = (
        1
        + (items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0)
        // block_bytes
    )
    match_dfs = []
    for block in range(num_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        search = _Windows(block_items, window_words, slop).search
        match_dfs.append(
            materialize(index_df.drop("documents").mapInArrow(search, _MATCH_SCHEMA))
        )
    return reduce(DataFrame.union, match_dfs)


class _Windows:
    """Sliding windows for a block of query items, stored as ranges over the items' words."""

    def __init__(self, items: pa.Table, window_words: int, slop: int):
        words = tokenize_for_index(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        self.slop = slop
        self.item_ids = items["item_id"].combine_chunks()
        self.terms = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.starts = spread(words.bounds[:-1], window_counts)
        self.items = np.repeat(np.arange(len(window_counts)), window_counts)
        self.lengths = np.minimum(words.counts, window_words)[self.items]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one record batch for each index segment that has matches."""
        for batch in batches:
            for row in range(len(batch)):
                segment = _Segment(
                    batch["postings"][row].values, batch["word_counts"][row].values
                )
                term_ids = np.full(len(self.terms), -1, np.int32)
                query_indices = lookup_indices(batch["terms"][row].values, self.terms)
                term_ids[query_indices[query_indices >= 0]] = np.flatnonzero(
                    query_indices >= 0
                )
                spans = list(self._spans(segment, term_ids[self.words]))
                if spans:
                    yield self._describe(
                        batch["segment"][row],
                        segment,
                        *_merge_overlapping_ranges(*np.hstack(spans)),
                    )

    def _spans(self, segment: _Segment, term_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield match start and stop positions, with the item index packed into the high bits."""
        cumulative_missing = sizes_to_offsets(term_ids < 0)
        has_all_terms = (
            cumulative_missing[self.starts + self.lengths]
            == cumulative_missing[self.starts]
        )
        for length in np.unique(self.lengths[has_all_terms]):
            windows = np.flatnonzero(has_all_terms & (self.lengths == length))
            phrases = term_ids[self.starts[windows, None] + np.arange(length)]
            for phrase_ids, start, stop in segment.matches(phrases, self.slop):
                item_bits = self.items[windows[phrase_ids]] << POSITION_BITS
                yield _merge_overlapping_ranges(item_bits | start, item_bits | stop)

    def _describe(
        self,
        segment_id: pa.Scalar,
        segment: _Segment,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.RecordBatch:
        slots = segment.slot_of(starts & _POSITION_MASK)
        return pa.record_batch(
            {
                "segment": pa.repeat(segment_id, len(slots)),
                "slot": slots.astype(np.int32),
                "item_id": self.item_ids.take(starts >> POSITION_BITS),
                "start": (starts & _POSITION_MASK) - segment.bounds[slots],
                "stop": (stops & _POSITION_MASK) - segment.bounds[slots],
            }
        )


class _Segment:
    """The postings of one segment, stored as a sorted array of packed (term, position) keys."""

    def __init__(self, postings: pa.ListArray, word_counts: pa.Array):
        self.bounds = sizes_to_offsets(word_counts.to_numpy())
        self.frequencies = postings.value_lengths().to_numpy()
        self.offsets = sizes_to_offsets(self.frequencies)
        term_bits = np.repeat(
            np.arange(len(postings)) << POSITION_BITS, self.frequencies
        )
        self.entries = np.append(
            term_bits | postings.flatten().to_numpy(), len(postings) << POSITION_BITS
        )

    def slot_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the slot of the document containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Match each row of term ids in `phrases`, yielding (phrase index, start, stop) arrays."""
        frequency_order = np.argsort(self.frequencies[phrases], axis=1, kind="stable")
        rarest = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        counts = self.frequencies[rarest]
        for low, high in bounded_ranges(counts, _CANDIDATE_BATCH_SIZE // (slop + 1)):
            phrase_ids = np.repeat(np.arange(low, high), counts[low:high])
            anchors = (
                self.entries[spread(self.offsets[rarest[low:high]], counts[low:high])]
                & _POSITION_MASK
            )
            starts = np.maximum(
                (anchors - frequency_order[phrase_ids, 0])[:, None]
                - np.arange(slop + 1),
                0,
            )
            candidates, _ = count_by_key(phrase_ids[:, None] << POSITION_BITS | starts)
            phrase_ids = candidates >> POSITION_BITS
            start = candidates & _POSITION_MASK
            for offsets in frequency_order.T:
                offset = offsets[phrase_ids]
                within_slop = self._wait(
                    phrases[phrase_ids, offset], start + offset
                ) <= slop * (offset > 0)
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            stop = (
                self._walk(phrases[phrase_ids], start)
                if slop
                else start + phrases.shape[1]
            )
            is_match = (stop - start <= phrases.shape[1] + slop) & (
                stop <= self.bounds[self.slot_of(start) + 1]
            )
            if is_match.any():
                yield phrase_ids[is_match], start[is_match], stop[is_match]

    def _wait(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance in words from each position to the next occurrence of its term.

        If there is no such occurrence, the distance extends past the end of the segment.
        """
        search_keys = term_ids.astype(np.int64) << POSITION_BITS | positions
        return self.entries[np.searchsorted(self.entries, search_keys)] - search_keys

    def _walk(self, phrases: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return each phrase's earliest stop position by greedily matching its terms in order from `start`."""
        stop = start
        for term_ids in phrases.T:
            stop = np.minimum(
                stop + self._wait(term_ids, stop) + 1, self.bounds[-1] + 1
            )
        return stop


def _merge_overlapping_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping ranges. Adjacent ranges stay separate, as they may be in different documents."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_disjoint = starts[1:] >= stops[:-1]
    return np.stack(
        [starts[np.append(True, is_disjoint)], stops[np.append(is_disjoint, True)]]
    )
