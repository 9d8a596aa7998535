"""A gap-weighted subsequence kernel on words (Lodhi et al., JMLR 2002) and an SVM built on it.

Two words are similar if they share subsequences, each weighted with a decay per skipped character. The
kernel is the inner product of the words' hashed subsequence features. An SVM over Nyström landmarks
therefore reduces to a single weight table, and scoring a word is linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from rollbook.llm.tasks import iter_chunks
from rollbook.llm.words import concat_ranges

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.7

# (offsets, weight) pairs, with offsets relative to the subsequence's first character.
_SUBSEQUENCE_PATTERNS = [
    ((0, *rest), DECAY ** (rest[-1] + 1 - length))
    for length in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, length + MAX_SKIPPED), length - 1)
]
_SLOT_BITS = 22
# Odd constants with well-mixed bits, one for each character of a subsequence.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_WORD_BATCH_BYTES = 128 * 1024
_EXAMPLE_BATCH_SIZE = 2048


class _EncodedWords:
    """Words in a flat array of code points, each padded with a space on both sides as a boundary marker."""

    def __init__(self, words: pa.Array):
        strings = words.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        code_points = np.frombuffer(
            f" {'  '.join(strings)} ".encode("utf-32-le"), np.uint32
        )
        char_hashes = (
            np.pad(code_points, (0, max(SUBSEQUENCE_LENGTHS) + MAX_SKIPPED))
            * _MULTIPLIERS[:, None]
        )
        self._mixed = (char_hashes ^ (char_hashes >> 15)) * _MULTIPLIERS[:, None]
        self._room = np.repeat(lengths, lengths) - concat_ranges(
            np.zeros_like(lengths), lengths
        )
        self.owners = np.repeat(np.arange(lengths.size), lengths)
        # Compute each norm from the word's length alone, assuming no repeated subsequences.
        squared_norms = sum(
            weight**2 * np.maximum(lengths - offsets[-1], 0)
            for offsets, weight in _SUBSEQUENCE_PATTERNS
        )
        self.norms = np.sqrt(np.maximum(squared_norms, 1))

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield, for each pattern, the hash slot at each position, a within-word mask and the weight."""
        for offsets, weight in _SUBSEQUENCE_PATTERNS:
            hashes = sum(
                char_hashes[i : i + self.owners.size]
                for char_hashes, i in zip(self._mixed, offsets)
            )
            yield hashes >> (32 - _SLOT_BITS), self._room > offsets[-1], weight

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as word indices, hash slots and summed values, sorted by slot."""
        entries = (
            (
                self.owners[in_bounds],
                slots[in_bounds],
                weight / self.norms[self.owners[in_bounds]],
            )
            for slots, in_bounds, weight in self.subsequences()
        )
        word_indices, slots, values = map(np.concatenate, zip(*entries))
        keys, inverse = np.unique(
            slots.astype(np.int64) * self.norms.size + word_indices, return_inverse=True
        )
        return (
            keys % self.norms.size,
            keys // self.norms.size,
            np.bincount(inverse, values),
        )


def kernel(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the word-by-landmark kernel matrix: about 1 for identical words and 0 for unrelated ones."""
    landmark_indices, landmark_slots, landmark_values = _EncodedWords(
        landmarks
    ).features()
    matrix = np.empty((len(words), len(landmarks)))
    for chunk in iter_chunks(words, 1024):
        word_indices, word_slots, word_values = _EncodedWords(words[chunk]).features()
        starts = np.searchsorted(landmark_slots, word_slots)
        counts = np.searchsorted(landmark_slots, word_slots, "right") - starts
        matches = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(word_indices, counts) * len(landmarks) + landmark_indices[matches]
        )
        sums = np.bincount(
            flat_indices,
            np.repeat(word_values, counts) * landmark_values[matches],
            matrix[chunk].size,
        )
        matrix[chunk] = sums.reshape(-1, len(landmarks))
    return matrix


@dataclass(frozen=True)
class KernelSVM:
    """A trained SVM whose margin for a word is ``kernel(word, landmarks) @ coefficients + bias``."""

    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        landmark_indices, slots, values = _EncodedWords(self.landmarks).features()
        weight_table = np.zeros(2**_SLOT_BITS, np.float32)
        np.add.at(
            weight_table,
            slots,
            (values * self.coefficients[landmark_indices]).astype(np.float32),
        )
        margins = np.empty(len(words))
        for chunk in iter_chunks(words, _WORD_BATCH_BYTES):
            encoded = _EncodedWords(words[chunk])
            weights = sum(
                weight_table.take(slots) * in_bounds * weight
                for slots, in_bounds, weight in encoded.subsequences()
            )
            margins[chunk] = (
                np.bincount(encoded.owners, weights) / encoded.norms + self.bias
            )
        return margins


def train(
    words: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> KernelSVM:
    """Minimise ``|w|² + Σ cost · max(0, 1 - label · margin)²`` in the span of the landmarks.

    Labels are -1 or +1. The Nyström map reduces this to a linear SVM, solved in a few Newton iterations.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    batches = [
        slice(start, start + _EXAMPLE_BATCH_SIZE)
        for start in range(0, len(words), _EXAMPLE_BATCH_SIZE)
    ]
    features = np.ones((len(words), whitening.shape[1] + 1))
    for batch in batches:
        features[batch, :-1] = kernel(words[batch], landmarks) @ whitening

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        is_support = labels * (features @ weights) < 1
        weighted_blocks = (
            (features[batch] * np.sqrt(costs[batch, None]))[is_support[batch]]
            for batch in batches
        )
        hessian = sum(
            (block.T @ block for block in weighted_blocks), np.eye(weights.size)
        )
        optimum = np.linalg.solve(hessian, (costs * labels * is_support) @ features)
        next_weights = min(
            (weights + (optimum - weights) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        improvement, weights = 1 - loss(next_weights) / loss(weights), next_weights
        if improvement < 1e-4:
            break
    return KernelSVM(landmarks, whitening @ weights[:-1], float(weights[-1]))
