"""Bin packing heuristics that choose which piece lengths share a sequence.

They operate on the length histogram and allocate identical sequences in bulk, so time and memory depend on the
sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

# Maximum number of pieces combined to fill a gap exactly.
MAX_COMBINATION = 3


class PackingPattern(NamedTuple):
    """A sequence layout repeated `sequences` times. `slots` lists the (length, piece count) pairs in each sequence."""

    slots: tuple[tuple[int, int], ...]
    sequences: int


def choose_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fits where found, then best-fit decreasing for the rest."""
    inventory = _PieceInventory(histogram, capacity)
    patterns, residual_histogram = [], {}
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length]:
            if exact_fit := inventory.fill(length):
                num_sequences = min(
                    int(inventory.counts[piece_length]) // num_pieces
                    for piece_length, num_pieces in exact_fit.items()
                )
                patterns.append(PackingPattern(tuple(exact_fit.items()), num_sequences))
                for piece_length, num_pieces in exact_fit.items():
                    inventory.consume(piece_length, num_pieces * num_sequences)
            else:
                residual_histogram[length] = int(inventory.counts[length])
                inventory.consume(length, residual_histogram[length])
    return patterns + best_fit_decreasing(residual_histogram, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns_by_gap = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            gap, (slots, num_sequences) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, (length,))
            )
            num_pieces = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // num_pieces)
            insort(
                patterns_by_gap,
                (
                    gap - num_pieces * length,
                    PackingPattern((*slots, (length, num_pieces)), num_filled),
                ),
            )
            if num_filled < num_sequences:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(slots, num_sequences - num_filled)),
                )
            remaining -= num_filled * num_pieces
    return [pattern for _, pattern in patterns_by_gap if pattern.slots]


class _PieceInventory:
    """Tracks the available pieces and indexes the sums of one, two and three of their lengths.

    `ways[n][total]` is the number of ordered n-tuples of available lengths that sum to `total`. Sums are small
    integers, so each table is indexed directly by the sum.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(MAX_COMBINATION):
            self.ways.append(
                np.convolve(self.ways[-1], self.counts > 0)[: capacity + 1]
            )

    def consume(self, length: int, num_pieces: int) -> None:
        self.counts[length] -= num_pieces
        if not self.counts[length]:
            # This length is exhausted, so subtract the tuples that use it once, twice or three times.
            for size in range(1, MAX_COMBINATION + 1):
                for repeats in range(1, min(size, self.capacity // length) + 1):
                    self.ways[size][repeats * length :] -= (
                        comb(size, repeats)
                        * self.ways[size - repeats][: -repeats * length]
                    )

    def fill(self, length: int) -> Counter | None:
        """Return piece counts by length for an exactly full sequence, or None if none is found.

        The sequence starts with `length`, the longest available. Until some combination fills the remaining gap
        exactly, the longest pieces that fit are added greedily to narrow it.
        """
        selected = Counter([length])
        gap = self.capacity - length
        available = self.counts.copy()
        available[length] -= 1
        while gap:
            for size in range(1, MAX_COMBINATION + 1):
                for complement in self._complements(gap, size, available.copy()):
                    return selected + Counter(complement)
            candidate_lengths = np.flatnonzero(available[: gap + 1])
            if not len(candidate_lengths):
                return None
            longest = int(candidate_lengths[-1])
            num_pieces = min(
                int(available[longest]), max(1, gap // longest - MAX_COMBINATION)
            )
            selected[longest] += num_pieces
            available[longest] -= num_pieces
            gap -= num_pieces * longest
        return selected

    def _complements(
        self, gap: int, size: int, available: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield tuples of `size` available lengths that sum to `gap`, most balanced first to conserve short pieces."""
        if not self.ways[size][gap]:
            return
        if size == 1:
            yield from [(gap,)] if available[gap] else []
            return
        balanced_length = -(-gap // size)
        for longest in balanced_length + np.flatnonzero(
            (available[balanced_length : gap + 1] > 0)
            & (self.ways[size - 1][gap - balanced_length :: -1] > 0)
        ):
            available[longest] -= 1
            for rest in self._complements(gap - int(longest), size - 1, available):
                yield int(longest), *rest
            available[longest] += 1
