"""Executor-side steps of near-duplicate detection: sketch texts and link similar texts within a tile."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rollbook.llm.setsketch import JointEstimate, sketch
from rollbook.llm.words import TokenizedTexts

SKETCH_DDL = "doc_id BIGINT, n_bytes BIGINT, n_shingles BIGINT, set_digest BINARY, registers BINARY"
LINK_DDL = "node BIGINT, centre BIGINT"

# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``words``-word shingle sets have a Jaccard similarity >= ``percent``.

    A pair is an LSH candidate if all ``band_size`` registers match in one of the ``bands``. It is verified
    unless its likelihood ratio at the threshold is below ``odds``. With the defaults, the false negative
    probability is 2.4e-6 at the threshold and 5e-9 at a similarity of 0.8. Lower thresholds need shorter bands.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5
    odds: float = 1e-7

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            merged.size - intersection_size
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Fewer than ``shingle_size`` words form one shingle."""
    words = TokenizedTexts.lower_cased(texts)
    word_hashes = words.hashes()[words.codes]
    window_hashes = _window_hashes(word_hashes, shingle_size)
    for start, end in pairwise(words.starts.tolist()):
        if end - start >= shingle_size:
            shingles = np.sort(window_hashes[start : end - shingle_size + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        else:
            yield _window_hashes(word_hashes[start:end], max(end - start, 1))


def _window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = np.zeros(max(word_hashes.size - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes += word_hashes[offset : offset + hashes.size]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def sketch_texts(config: SimilarityConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    doc_shingles = list(shingle_sets(docs["text"], config.words))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
            "n_shingles": [shingles.size for shingles in doc_shingles],
            "set_digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in doc_shingles
            ],
            "registers": [
                sketch(shingles, config.registers).tobytes()
                for shingles in doc_shingles
            ],
        }
    )


def link_tile(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare ``probe`` rows with ``target`` rows and merge the ``label`` values of near duplicates.

    Pairs that already share a label are skipped, so a tile of near duplicates needs about one verification
    per text. Returns an edge from each merged label to the smallest label it was merged with.
    """
    doc_shingles = list(shingle_sets(tile["text"].combine_chunks(), config.words))
    sizes = np.array([shingles.size for shingles in doc_shingles])
    registers = np.stack(
        [sketch(shingles, config.registers) for shingles in doc_shingles]
    )
    weights = np.cumprod(np.full(config.band_size, _HASH_MULTIPLIER))
    band_hashes = (
        registers.reshape(len(doc_shingles), config.bands, -1).astype(np.uint64)
        @ weights
    )

    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    is_pending = tile["target"].to_numpy() & (sizes > 0)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[probe]).any(axis=1)
        ]
        if not candidates.size:
            continue
        estimate = JointEstimate(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        for candidate in candidates[estimate.allows(config.percent / 100, config.odds)]:
            min_label, max_label = sorted((labels[probe], labels[candidate]))
            if min_label != max_label and config.holds(
                doc_shingles[probe], doc_shingles[candidate]
            ):
                labels[labels == max_label] = min_label
    is_merged = labels != initial_labels
    return pa.table({"node": initial_labels[is_merged], "centre": labels[is_merged]})
