"""Score documents by likelihood under a subword lattice model and a word-unigram baseline.

Subword pieces never span whitespace, so a text's lattice is the concatenation of its word lattices, and its
marginal probability is the product of the word and end-of-text probabilities. The vocabulary is pretrained
and fixed. Its scores are the prior for the piece weights, which are then fitted to the training words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.lattice import (
    END,
    PieceTrie,
    expected_piece_counts,
    read_vocabulary,
    word_log_probabilities,
)
from rollbook.llm.tasks import map_chunks
from rollbook.llm.words import WordCache, TokenizedTexts
from rollbook.session import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel in the counts.
_END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 32
# Expected counts are summed in fixed point at this resolution so the result is independent of summation order.
_PIECE_COUNT_RESOLUTION = 2.0**-16

_SCORED_DDL = """doc_id BIGINT, n_tokens BIGINT, score DOUBLE, common_known BIGINT, common_log_counts DOUBLE,
    rare_words ARRAY<STRING>"""


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds the materialized ``count`` of each training ``word`` and the end token."""

    trie: PieceTrie
    log_weights: np.ndarray
    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit(
    docs: DataFrame,
    vocabulary_path: str,
    n_iterations: int = 2,
    prior_strength: float = 10_000,
) -> LanguageModel:
    """Count the words in ``text`` and fit the piece weights with ``n_iterations`` of expectation-maximization.

    The vocabulary scores act as a prior worth ``prior_strength`` pseudo-counts. With no iterations or no
    rows, the model equals the prior. Null text is treated as empty, and duplicate rows are each counted.
    """
    partial_counts = map_chunks(
        docs.select("text"), "text", _count_words, "word STRING, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end = F.col("word") == _END_TOKEN
    sums = (
        F.zeroifnull(F.sum(column))
        for column in (F.when(is_end, F.col("count")), "count")
    )
    n_texts, n_tokens, n_distinct = counts.agg(*sums, F.count("*")).first()

    pieces, prior = read_vocabulary(vocabulary_path)
    trie = PieceTrie(pieces)
    log_weights = np.log(prior)
    for _ in range(n_iterations):
        piece_counts = (
            _compute_piece_counts(counts.filter(~is_end), trie, log_weights)
            + prior_strength * prior
        )
        piece_counts[END] += n_texts
        log_weights = np.log(piece_counts / piece_counts.sum())
    return LanguageModel(trie, log_weights, counts, n_texts, n_tokens, n_distinct)


def score(
    docs: DataFrame, model: LanguageModel, max_common_words: int = 2**20
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``doc_id`` and ``text``.

    Tokens are the ASCII-lowercased words plus one end token; known tokens are those seen in training.
    ``score`` is the text's log10 probability marginalized over all segmentations, and ``base_score`` is its
    log10 probability under word unigrams with add-one smoothing. Null or blank text has only the end token.
    Rows are scored independently, even if ids repeat. Other columns are dropped; empty input gives empty output.

    At most ``max_common_words`` short words can have a training frequency of ``1 / max_common_words`` or more.
    Their counts are sent to every task, so only the remaining words need a join.
    """
    is_common = (F.col("count") >= model.n_tokens / max_common_words) & (
        F.length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    scorer = _Scorer(
        model.trie, model.log_weights, model.counts.filter(is_common).toArrow()
    )
    scored = map_chunks(
        docs.select(F.col("doc_id").cast("long"), "text"), "text", scorer, _SCORED_DDL
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_word_stats = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(model.counts.filter(~is_common).hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = (
        F.col("common_log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(model.n_texts + 1)
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (
            F.col("common_known") + F.zeroifnull("rare_known") + int(model.n_texts > 0)
        ).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _count_words(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.lower_cased(docs["text"])
    tokens = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    return pa.record_batch(
        {"word": tokens, "count": np.append(np.bincount(words.codes), docs.num_rows)}
    )


def _compute_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(log_weights.size)
        for batch in batches:
            piece_counts += expected_piece_counts(
                batch["word"], batch["count"].to_numpy(), trie, log_weights
            )
        scaled_counts = np.rint(piece_counts / _PIECE_COUNT_RESOLUTION).astype(np.int64)
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(scaled_counts),
                "units": scaled_counts[scaled_counts != 0],
            }
        )

    totals = (
        word_counts.mapInArrow(count_partition, "piece BIGINT, units BIGINT")
        .groupBy("piece")
        .sum("units")
    )
    piece_ids, scaled_totals = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    return (
        np.bincount(piece_ids, scaled_totals, log_weights.size)
        * _PIECE_COUNT_RESOLUTION
    )


class _Scorer:
    """Compute each text's lattice score and common-word statistics, and collect its rare words for a later join."""

    def __init__(
        self, trie: PieceTrie, log_weights: np.ndarray, common_counts: pa.Table
    ):
        self._lattice = WordCache(
            lambda words: word_log_probabilities(words, trie, log_weights).tolist()
        )
        self._log_end = log_weights[END]
        self._common = common_counts.combine_chunks()

    def __call__(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.lower_cased(docs["text"])
        indices = pc.index_in(words.distinct, self._common["word"])
        counts = self._common["count"].take(indices).fill_null(0).to_numpy()
        n_common = words.total((counts > 0).astype(np.int64))
        rare_words = words.distinct.take(words.codes[counts[words.codes] == 0])
        log_probability = (
            words.total(self._lattice(words.distinct).astype(float)) + self._log_end
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": words.counts + 1,
                "score": log_probability / math.log(10),
                "common_known": n_common,
                "common_log_counts": words.total(np.log10(counts + 1)),
                "rare_words": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(words.counts - n_common)), rare_words
                ),
            }
        )
