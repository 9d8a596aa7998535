"""SetSketch (Ertl, VLDB 2021): a MinHash variant that stores its minima on a logarithmic scale.

Each element generates one exponential variate per register. A register stores the minimum as
``floor(1 - log_b(minimum))``, clipped to 16 bits. The probability that two sets match on a register is
at least their Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

# Parameters from the paper for two-byte registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# Sized so that one batch's registers-by-elements matrix fits in the CPU cache.
_ELEMENT_BATCH_SIZE = 1024


def sketch(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute ``size`` registers for a set of well-mixed 64-bit hashes. An empty set gives all zeros."""
    if not hashes.size:
        return np.zeros(size, REGISTER_DTYPE)
    seeds = (hashes >> 32).astype(np.uint32) | 1
    batches = (
        seeds[start : start + _ELEMENT_BATCH_SIZE]
        for start in range(0, seeds.size, _ELEMENT_BATCH_SIZE)
    )
    min_hashes = np.minimum.reduce(
        [(_multipliers(size) * batch).min(axis=1) for batch in batches]
    )
    # The uniform-to-exponential transform is monotonic, so it only needs to be applied to the minima.
    minima = -np.log1p(min_hashes / -(2.0**32)) / RATE
    return np.clip(
        1 - np.log(minima) / np.log(BASE), 0, np.iinfo(REGISTER_DTYPE).max
    ).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


class JointEstimate:
    """Jaccard similarity estimates between one set and several others, computed from their sketches.

    A register is greater in the set that exclusively contains the union's minimum, and equal if that element
    is shared. The greater/less/equal counts are multinomial; the likelihood used here assumes a base near 1.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(registers > other_registers, axis=1)
        self._less = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = registers.size - self._greater - self._less
        self._share = size / (size + other_sizes)

        u, v = self._share, 1 - self._share
        left = u**2 * (self._equal + self._less)
        right = v**2 * (self._equal + self._greater)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._less * self._greater * (u * v) ** 2
        )
        self.jaccard = (left + right - root) / (2 * registers.size * u * v)

    def allows(self, threshold: float, min_likelihood_ratio: float) -> np.ndarray:
        """Test whether a similarity >= ``threshold`` has at least ``min_likelihood_ratio`` of the maximum likelihood."""
        log_ratio = self._log_likelihood(threshold) - self._log_likelihood(self.jaccard)
        return (self.jaccard >= threshold) | (log_ratio >= np.log(min_likelihood_ratio))

    def _log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        u, v = self._share, 1 - self._share
        terms = (
            (self._greater, u - v * jaccard),
            (self._less, v - u * jaccard),
            (self._equal, jaccard),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in terms
        )


@cache
def _multipliers(size: int) -> np.ndarray:
    multipliers = [
        xxhash.xxh32_intdigest(b"register", seed) | 1 for seed in range(size)
    ]
    return np.array(multipliers, np.uint32)[:, None]
