"""Tokenize texts on ASCII whitespace. Expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate size of a CPython dict entry with a short key and value.
_ENTRY_BYTES = 170


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[starts[i]:starts[i + 1]]]``. Null texts have no words."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy().astype(np.int64),
        )

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize after lowercasing ASCII letters only."""
        return cls.of(pc.ascii_lower(texts))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's words, given one value per distinct word."""
        sums = np.zeros(len(self.counts), values.dtype)
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values[self.codes], self.starts[:-1][non_empty]
        )
        return sums


class WordCache:
    """Cache per-word results up to a memory limit, without eviction, since frequent words tend to appear early."""

    def __init__(
        self, compute: Callable[[pa.Array], list], memory_bytes: int = 96 * 1024**2
    ):
        self._compute = compute
        self._known: dict[str, object] = {}
        self._room = memory_bytes

    def __call__(self, words: pa.Array) -> np.ndarray:
        keys = words.to_numpy(zero_copy_only=False)
        values = np.fromiter(map(self._known.get, keys), object, len(keys))
        misses = np.flatnonzero(np.equal(values, None))
        if misses.size:
            uncached_words = words.take(misses)
            values[misses] = np.fromiter(
                self._compute(uncached_words), object, misses.size
            )
            if self._room > 0:
                self._known.update(zip(keys[misses], values[misses]))
                self._room -= 3 * uncached_words.nbytes + _ENTRY_BYTES * misses.size
        return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
