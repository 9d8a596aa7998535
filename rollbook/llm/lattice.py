"""Word probabilities under a unigram subword model, marginalized over all segmentations.

Each word is UTF-8 encoded with a leading space. Every vocabulary piece that occurs in it is an edge
between two byte offsets. Every single byte is also a piece, so any word has a path (Kudo, ACL 2018).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from rollbook.llm.tasks import iter_chunks
from rollbook.llm.words import concat_ranges

# ID of the end-of-text piece, which is represented by the empty byte string.
END = 0

# A lattice needs about 200 times as much memory as its input words.
_LATTICE_BYTES = 128 * 1024


def read_vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Load the pieces of a SentencePiece model that can occur within a word, and their probabilities.

    Unigram scores are log probabilities. BPE scores are ranks, which are converted to probabilities
    using Zipf's law. Byte pieces and the end-of-text piece have no score and get the minimum probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    ]
    scores = np.array(model.get_score(piece_ids))
    are_ranks = (scores == np.round(scores)).all()
    weights = (
        1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
        if are_ranks
        else np.exp(scores)
    )

    piece_weights = defaultdict(
        float,
        dict.fromkeys([b"", *(bytes([byte]) for byte in range(256))], weights.min()),
    )
    for piece, weight in zip(model.id_to_piece(piece_ids), weights):
        if "▁" not in piece[1:]:
            piece_weights[piece.replace("▁", " ").encode()] += weight
    weights = np.array(list(piece_weights.values()))
    return list(piece_weights), weights / weights.sum()


class PieceTrie:
    """Trie that finds all occurrences of vocabulary pieces in a byte array, vectorized over start offsets."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [256 * node_ids.get(prefix[:-1], -1) + prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def matches(
        self, buffer: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield start offsets, end offsets and piece IDs. The last byte must be a sentinel that continues no piece."""
        nodes, length = np.full(starts.size, -1), 0
        while starts.size:
            nodes = self._steps.get_indexer(256 * nodes + buffer[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            is_terminal = self._pieces[nodes] >= 0
            yield starts[is_terminal], starts[is_terminal] + length, self._pieces[
                nodes[is_terminal]
            ]


class _Lattice:
    """Segmentation lattices for a batch of words. Each forward or backward step handles one offset in all words."""

    def __init__(self, words: pa.Array, trie: PieceTrie, log_weights: np.ndarray):
        encoded_words = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, encoded_words), np.int64, len(encoded_words)) + 1
        buffer = np.frombuffer(b" " + b" ".join(encoded_words) + b" ", np.uint8)
        word_ids = np.repeat(np.arange(sizes.size), sizes)
        offsets = concat_ranges(np.zeros_like(sizes), sizes)
        starts, ends, piece_ids = map(
            np.concatenate, zip(*trie.matches(buffer, np.arange(word_ids.size)))
        )

        order = np.argsort(
            offsets[starts].astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(
                [0, *np.cumsum(np.bincount(offsets[starts])).tolist()]
            )
        ]
        self.words = word_ids[starts[order]]
        self.pieces = piece_ids[order]
        # A word of n bytes has n + 1 nodes.
        self._tails, self._heads = starts[order] + self.words, ends[order] + self.words
        self._last = np.cumsum(sizes + 1) - 1
        self._weights = log_weights[self.pieces]
        self._forward = self._sweep(
            self._last - sizes, self._tails, self._heads, self._steps
        )
        self.log_probabilities = self._forward[self._last]

    def posteriors(self) -> np.ndarray:
        """Return the posterior probability that each edge is used in its word's segmentation."""
        backward = self._sweep(self._last, self._heads, self._tails, self._steps[::-1])
        edge_log_probs = (
            self._forward[self._tails] + self._weights + backward[self._heads]
        )
        return np.exp(edge_log_probs - self.log_probabilities[self.words])

    def _sweep(
        self, origins: np.ndarray, src: np.ndarray, dst: np.ndarray, steps: list[slice]
    ) -> np.ndarray:
        log_probs = np.full(self._last[-1] + 1, -np.inf)
        log_probs[origins] = 0.0
        for edges in steps:
            np.logaddexp.at(
                log_probs, dst[edges], log_probs[src[edges]] + self._weights[edges]
            )
        return log_probs


def word_log_probabilities(
    words: pa.Array, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Compute the natural log of each word's marginal probability using the forward algorithm."""
    log_probs = np.empty(len(words))
    for chunk in iter_chunks(words, _LATTICE_BYTES):
        log_probs[chunk] = _Lattice(words[chunk], trie, log_weights).log_probabilities
    return log_probs


def expected_piece_counts(
    words: pa.Array, counts: np.ndarray, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count over all segmentations, weighted by the word counts."""
    piece_counts = np.zeros(log_weights.size)
    for chunk in iter_chunks(words, _LATTICE_BYTES):
        lattice = _Lattice(words[chunk], trie, log_weights)
        piece_counts += np.bincount(
            lattice.pieces,
            lattice.posteriors() * counts[chunk][lattice.words],
            piece_counts.size,
        )
    return piece_counts
