"""Turning documents into token ids with a ready-made tokenizer, in pieces that fit a window."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.tasks import map_chunks
from rollbook.llm.words import WordCache, TokenizedTexts, concat_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_DDL = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, token_ids BINARY"
)

# A call of the tokenizer costs as much as several words, so words are sent in lines, parted by a mark.
_WORDS_PER_LINE = 200
_MARKER = "~"
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " One  two,\tTHREE?!\n\nfour's 5. café; "


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    """Cut each row's token ids, followed by ``end_id``, into full windows and a remainder.

    A piece has its ``doc_id``, its ``start`` and ``length`` among the ``doc_tokens``, and its
    ``token_ids`` as little-endian 32-bit numbers. A null or blank ``text`` is just the end id. Strings of
    special tokens are ordinary text. Every row is cut by itself, whatever its id and length. Other columns are
    left out, and no rows give no pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def pieces(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = pc.binary_join_element_wise(
            _get_encoder(definition.value).encode(rows["text"]), end, b""
        )
        return _split_into_windows(rows["doc_id"], ids, window)

    return map_chunks(
        docs.select(F.col("doc_id").cast("long"), "text"), "text", pieces, PIECES_DDL
    )


def _split_into_windows(
    doc_ids: pa.Array, ids: pa.Array, window: int
) -> pa.RecordBatch:
    tokens = (
        pc.binary_length(ids).to_numpy().astype(np.int64) // TOKEN_ID_DTYPE.itemsize
    )
    counts = -(-tokens // window)
    owners = np.repeat(np.arange(counts.size), counts)
    starts = window * concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(tokens[owners] - starts, window)
    # The pieces are other offsets into the same bytes.
    offsets = pa.py_buffer(
        np.append(0, np.cumsum(lengths * TOKEN_ID_DTYPE.itemsize)).astype(np.int32)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "start": starts,
            "length": lengths,
            "doc_tokens": tokens[owners],
            "token_ids": pa.Array.from_buffers(
                pa.binary(), owners.size, [None, offsets, ids.buffers()[2]]
            ),
        }
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


class _Encoder:
    """Encodes each distinct word once and puts texts together from them, if that gives the same ids.

    It does for a tokenizer that ignores case and white space and parts letters from punctuation.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._ids(_MARKER)
        self._word_ids = WordCache(self._encode_words)
        self._goes_by_word = self._from_words(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._goes_by_word:
            return self._from_words(texts)
        return pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], pa.binary()
        )

    def _from_words(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.lower_cased(texts)
        stems = pc.ascii_rtrim(words.distinct, _PUNCTUATION)
        is_plain = pc.utf8_is_alpha(stems)
        endings = pc.replace_substring_regex(
            words.distinct, f"^[^{_PUNCTUATION}]+", "", max_replacements=1
        )
        parts = (
            pc.if_else(is_plain, stems, words.distinct),
            pc.if_else(is_plain, endings, ""),
        )
        ids = pc.binary_join_element_wise(*map(self._remembered, parts), b"").take(
            words.codes
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.starts, ids), b"")

    def _remembered(self, parts: pa.Array) -> pa.Array:
        distinct = parts.dictionary_encode()
        return pa.array(self._word_ids(distinct.dictionary), pa.binary()).take(
            distinct.indices
        )

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        encoded = []
        for line in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_LINE):
            parts = (
                self._ids(f" {_MARKER} ".join(line)).split(self._mark)
                if self._mark
                else []
            )
            # A word that holds the mark's token splits too, and then the line is encoded word by word.
            clean = len(parts) == len(line) and not any(
                len(part) % TOKEN_ID_DTYPE.itemsize for part in parts
            )
            encoded += parts if clean else map(self._ids, line)
        return encoded

    def _ids(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
