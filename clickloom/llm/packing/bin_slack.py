"""Minimum bin slack packing (Gupta and Ho, 1999): fill each window in turn, minimizing unused capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first `length` ids and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Given (length, count) pairs, return the count per length that maximizes the total within `capacity`.

    Uses a bitset in which bit `s` is set if the lengths seen so far can sum to `s`. The search stops
    once `capacity` is reachable, and backtracking uses as few of the later lengths as possible. Listing
    long items first therefore saves the short ones for later windows.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        if reachable >> capacity:
            break
        steps.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask

    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected_counts[length] = selected_counts.get(length, 0) + 1
            total -= length
    return selected_counts


class PiecePool:
    """A buffer of pieces to be packed, indexed by length."""

    def __init__(self):
        self.tokens = 0
        self.pieces = 0
        self._lengths: list[int] = []
        self._by_length: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        """Add a piece to the pool. Its length must not exceed the window capacity."""
        length = len(piece.ids)
        if length not in self._by_length:
            insort(self._lengths, length)
        self._by_length.setdefault(length, []).append(piece)
        self.tokens += length
        self.pieces += 1

    def fill(self, capacity: int, max_slack: int) -> list[Piece]:
        """Remove and return the longest piece and the pieces that best fill the rest of its window.

        If the unused capacity still exceeds `max_slack`, a buffered piece is split to fill it.
        """
        window = [self._take(self._lengths[-1])]
        slack = capacity - len(window[0].ids)
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        length_counts = (
            (length, len(self._by_length[length])) for length in candidate_lengths
        )
        for length, count in solve_subset_sum(length_counts, slack).items():
            window.extend(self._take(length) for _ in range(count))
            slack -= length * count
        if slack > max_slack and self.pieces:
            head, remainder = self._take(self._lengths[0]).cut(slack)
            window.append(head)
            self.add(remainder)
        return window

    def _take(self, length: int) -> Piece:
        piece = self._by_length[length].pop()
        if not self._by_length[length]:
            del (
                self._by_length[length],
                self._lengths[bisect_left(self._lengths, length)],
            )
        self.tokens -= length
        self.pieces -= 1
        return piece
