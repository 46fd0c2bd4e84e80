"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The output is a list of patterns with repeat counts. Input size, output size and running time
depend on the sequence capacity, not on the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout of ``repeats`` sequences: ``pieces`` counts each length, ``gap`` is unused space."""

    pieces: Counter[int]
    gap: int
    repeats: int


class _PieceInventory:
    """Remaining piece counts, with a subset-sum index over combinations of up to three lengths.

    ``_ways[k][total]`` counts the ordered choices of ``k`` available lengths that sum to ``total``.
    The table is indexed directly by sum, so checking a gap for a complement takes one lookup.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = +Counter(counts)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in self.counts:
            self._index(length, 1)

    def _index(self, length: int, sign: int) -> None:
        """Add (``sign=1``) or remove (``sign=-1``) a length by binomial expansion, largest k first."""
        for k in range(_MAX_COMPLEMENT_PIECES, 0, -1):
            for count in range(1, k + 1):
                shifted_ways = self._ways[k, count * length :]
                shifted_ways += (
                    sign**count
                    * comb(k, count)
                    * self._ways[k - count, : len(shifted_ways)]
                )

    def take(self, pieces: Counter[int]) -> int:
        """Remove as many copies of a combination as are available and return how many."""
        repeats = min(self.counts[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                del self.counts[length]
                self._index(length, -1)
        return repeats

    def longest(self, limit: int, reserved: Counter[int]) -> int | None:
        """Return the largest available length up to ``limit``, excluding ``reserved`` pieces."""
        lengths = np.flatnonzero(self._ways[1, : limit + 1])[::-1]
        return next((int(n) for n in lengths if self.counts[n] > reserved[n]), None)

    def complement(self, gap: int, reserved: Counter[int]) -> Counter[int] | None:
        """Return the fewest unreserved pieces (at most three) that fill ``gap`` exactly, or None."""
        for k in np.flatnonzero(self._ways[:, gap]).tolist():
            for lengths in map(Counter, self._sums(gap, k, 1)):
                if all(
                    self.counts[n] >= count + reserved[n]
                    for n, count in lengths.items()
                ):
                    return lengths
        return None

    def _sums(self, total: int, k: int, min_length: int) -> Iterator[tuple[int, ...]]:
        """Yield sorted ``k``-tuples summing to ``total``, most balanced first to conserve short pieces."""
        if k == 0:
            yield ()
            return
        first_lengths = np.arange(total // k, min_length - 1, -1)
        is_feasible = (self._ways[1, first_lengths] > 0) & (
            self._ways[k - 1, total - first_lengths] > 0
        )
        for first in first_lengths[is_feasible].tolist():
            for rest in self._sums(total - first, k - 1, first):
                yield first, *rest


def _fill_greedily(
    inventory: _PieceInventory, capacity: int
) -> tuple[Counter[int], int]:
    """Select pieces longest first until a complement is found or none fit; return them and the gap."""
    selected, gap = Counter(), capacity
    while length := inventory.longest(gap, selected):
        available = inventory.counts[length] - selected[length]
        count = min(available, max(1, gap // length - _MAX_COMPLEMENT_PIECES))
        selected[length] += count
        gap -= count * length
        if (complement := inventory.complement(gap, selected)) is not None:
            return selected + complement, 0
    return selected, gap


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    by_gap = attrgetter("gap")
    patterns = [PackingPattern(Counter(), capacity, sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            pieces, gap, repeats = patterns.pop(
                bisect_left(patterns, length, key=by_gap)
            )
            count = min(gap // length, remaining)
            num_filled = min(repeats, remaining // count)
            remaining -= count * num_filled
            extended = PackingPattern(
                pieces + Counter({length: count}), gap - count * length, num_filled
            )
            insort(patterns, extended, key=by_gap)
            if num_filled < repeats:
                insort(
                    patterns,
                    PackingPattern(pieces, gap, repeats - num_filled),
                    key=by_gap,
                )
    return [pattern for pattern in patterns if pattern.pieces]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fits first, then best-fit decreasing.

    A piece with no exact complement is deferred to the best-fit pass along with the pieces greedily
    selected for it. Otherwise shorter pieces would consume those, leaving it alone in a sequence.
    """
    inventory = _PieceInventory(counts, capacity)
    full_patterns, residual_counts = [], Counter()
    while inventory.counts:
        pieces, gap = _fill_greedily(inventory, capacity)
        repeats = inventory.take(pieces)
        if gap:
            residual_counts.update(
                {length: count * repeats for length, count in pieces.items()}
            )
        else:
            full_patterns.append(PackingPattern(pieces, gap, repeats))
    return full_patterns + best_fit_decreasing(residual_counts, capacity)
