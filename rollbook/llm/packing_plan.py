"""Build a sequence packing plan from a histogram of chunk lengths.

Implements non-negative least-squares histogram packing (Krell et al., 2021). The cost depends on the
window size, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Adjacent lengths are binned into at most this many classes before combinations are enumerated.
_LENGTH_CLASSES = 256


class PlacementRun(NamedTuple):
    """Placement of ``count`` chunks of equal ``length``, with consecutive ranks starting at ``first_rank``.

    ``abreast`` chunks are placed back to back from token offset ``origin`` in the concatenated windows.
    The layout repeats at the same offset in each subsequent window.
    """

    length: int
    first_rank: int
    count: int
    abreast: int
    origin: int
    step: str


def plan_runs(
    histogram: Mapping[int, int], window: int, depth: int
) -> list[PlacementRun]:
    """Plan the placement of all chunks from their counts by length.

    1. ``least_squares``: enumerate the combinations of up to ``depth`` length classes that fill a window, and solve
       for the repeat counts that best fit the histogram. Counts are rounded and capped by the available chunks.
    2. ``greedy``: fill windows with the longest remaining chunks that fit.
    3. ``cut``: concatenate the chunks that would leave a larger gap than step 1 can, and split them at window
       boundaries. This keeps all windows but the last nearly full for any length distribution.
    """
    width = -(-window // _LENGTH_CLASSES)
    packer = _Packer(histogram, window, widest_gap=depth * (width - 1) + window % width)
    for classes, repeats in _solve_repeat_counts(
        histogram, window // width, width, depth
    ):
        packer.fill(
            [(width * (class_id - 1), width * class_id) for class_id in classes],
            repeats,
            "least_squares",
        )
    return packer.finish()


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``|matrix @ x - target|`` using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, which limits the loss from rounding.
    """
    passive_set = np.empty(0, int)
    values = np.empty(0)
    tolerance = 1e-12 * np.abs(target @ matrix).max()
    for _ in range(8 * target.size):
        gradient = (target - matrix[:, passive_set] @ values) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, gradient.argmax())
        values = np.append(values, 0.0)
        while (
            is_negative := (trial := _least_squares(matrix[:, passive_set], target)) < 0
        ).any():
            step_sizes = np.divide(
                values,
                values - trial,
                out=np.full(values.size, np.inf),
                where=is_negative,
            )
            values += step_sizes.min() * (trial - values)
            passive_set = np.delete(passive_set, step_sizes.argmin())
            values = np.delete(values, step_sizes.argmin())
        values = trial
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = values
    return solution


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    gram = columns.T @ columns
    return np.linalg.solve(gram + 1e-13 * np.diag(np.diag(gram)), target @ columns)


def _solve_repeat_counts(
    histogram: Mapping[int, int], n_bins: int, width: int, depth: int
) -> list[tuple[tuple, int]]:
    combinations = list(_combinations(n_bins, depth, n_bins))
    packing_matrix = np.zeros((n_bins, len(combinations)), order="F")
    bin_counts = np.zeros(n_bins + 1)
    for column, combination in enumerate(combinations):
        for class_id in combination:
            packing_matrix[class_id - 1, column] += 1
    for length, count in histogram.items():
        bin_counts[(length - 1) // width] += count
    # Weight residuals by token count, since leftover short chunks are easy to place later.
    weights = np.arange(1.0, n_bins + 1)
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], bin_counts[:n_bins] * weights
        )
    )
    return [
        (combination, int(count))
        for combination, count in zip(combinations, repeats)
        if count
    ]


def _combinations(total: int, depth: int, max_part: int) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` into at most ``depth`` descending parts, each up to ``max_part``."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(min(total, max_part), (total - 1) // depth, -1):
            yield from (
                (first, *rest)
                for rest in _combinations(total - first, depth - 1, first)
            )


class _Packer:
    """Allocates chunks to windows by length, repeating each packing pattern while enough chunks remain."""

    def __init__(self, histogram: Mapping[int, int], window: int, widest_gap: int):
        self._window = window
        self._widest_gap = widest_gap
        self._left = dict(histogram)
        self._lengths = sorted(histogram)
        self._placed: Counter[int] = Counter()
        self._runs: list[PlacementRun] = []
        self._tokens = 0

    def fill(self, slots: Sequence[tuple[int, int]], n_windows: int, step: str) -> None:
        """Fill up to ``n_windows`` with one chunk per length range ``(lower, upper]``, plus any others that fit."""
        while n_windows and (pattern := self._filling(slots)):
            repeats = min(
                n_windows,
                *(
                    self._left[length] // per_window
                    for length, per_window in pattern.items()
                ),
            )
            offset = self._tokens
            for length, per_window in pattern.items():
                self._take(length, repeats * per_window)
                self._place(length, repeats * per_window, per_window, offset, step)
                offset += length * per_window
            self._tokens += repeats * self._window
            n_windows -= repeats

    def finish(self) -> list[PlacementRun]:
        unplaced = []
        while self._lengths:
            max_length = self._lengths[-1]
            self.fill([(max_length - 1, max_length)], self._left[max_length], "greedy")
            if count := self._left[max_length]:
                unplaced.append((max_length, count))
                self._take(max_length, count)
        for length, count in unplaced:
            self._place(length, count, count, self._tokens, "cut")
            self._tokens += length * count
        return self._runs

    def _filling(self, slots: Sequence[tuple[int, int]]) -> Counter[int] | None:
        pattern: Counter[int] = Counter()
        capacity = self._window
        for lower, upper in slots:
            if (length := self._longest(upper, pattern)) <= lower:
                return None
            pattern[length] += 1
            capacity -= length
        while length := self._longest(capacity, pattern):
            n_extra = min(capacity // length, self._left[length] - pattern[length])
            pattern[length] += n_extra
            capacity -= n_extra * length
        return pattern if capacity <= self._widest_gap else None

    def _longest(self, max_length: int, reserved: Counter[int]) -> int:
        """Return the largest length up to ``max_length`` that still has an unreserved chunk, or 0 if none does."""
        candidates = (
            self._lengths[i]
            for i in reversed(range(bisect_right(self._lengths, max_length)))
        )
        return next(
            (length for length in candidates if self._left[length] > reserved[length]),
            0,
        )

    def _take(self, length: int, count: int) -> None:
        self._left[length] -= count
        if not self._left[length]:
            self._lengths.remove(length)

    def _place(
        self, length: int, count: int, per_window: int, offset: int, step: str
    ) -> None:
        self._runs.append(
            PlacementRun(length, self._placed[length], count, per_window, offset, step)
        )
        self._placed[length] += count
