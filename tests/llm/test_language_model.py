"""Test the forward algorithm against brute-force segmentation, and the baseline against word counts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import language_model, lattice
from rollbook.llm.vocabularies import PIECE_BPE, get_tokenizer_path
from tests.llm.corpora import documents, split_lowercase_words, generate_text
from tests.support import assert_same_rows, collect_sorted

WORDS = ["the", "reading", "a", "é", "梦x", "🙂", "\x00", "▁"]


@pytest.fixture(scope="module")
def vocabulary():
    return lattice.read_vocabulary(get_tokenizer_path(PIECE_BPE))


def segmentations(
    word_bytes: bytes, piece_ids: dict[bytes, int]
) -> Iterator[list[int]]:
    if not word_bytes:
        yield []
    for length in range(1, len(word_bytes) + 1):
        if word_bytes[:length] in piece_ids:
            yield from (
                [piece_ids[word_bytes[:length]], *rest]
                for rest in segmentations(word_bytes[length:], piece_ids)
            )


def test_marginals_and_expected_counts_match_brute_force(vocabulary):
    pieces, weights = vocabulary
    piece_ids = {piece: i for i, piece in enumerate(pieces)}
    word_counts = np.arange(1, len(WORDS) + 1)
    marginals = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(WORDS, word_counts):
        paths = list(segmentations(f" {word}".encode(), piece_ids))
        marginals.append(sum(weights[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * weights[path].prod() / marginals[-1]
            )

    model = (lattice.PieceTrie(pieces), np.log(weights))
    assert weights.sum() == pytest.approx(1)
    assert lattice.word_log_probabilities(pa.array(WORDS), *model) == pytest.approx(
        np.log(marginals)
    )
    assert np.allclose(
        lattice.expected_piece_counts(pa.array(WORDS), word_counts, *model),
        expected_counts,
    )


@pytest.fixture(scope="module")
def training_texts() -> list[str | None]:
    rng = Random(1)
    return [
        None,
        "",
        "The THE the É",
        "x" * 100,
        *(generate_text(rng, 300) for _ in range(60)),
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return language_model.fit(
        documents(spark, enumerate(training_texts)), get_tokenizer_path(PIECE_BPE)
    )


@pytest.mark.parametrize(
    "common_words", [1, 50, 2**20], ids=["all joined", "some joined", "all sent along"]
)
def test_scores_match_reference_with_joined_or_broadcast_counts(
    spark, training_texts, model, common_words
):
    counts = Counter(
        word for text in training_texts for word in [*split_lowercase_words(text), None]
    )
    rows = [
        (1, None),
        (2, " \n"),
        (3, "the É é unseen"),
        *[(4, generate_text(Random(2), 20_000))] * 2,
    ]
    rows += [(None, "x" * 100), (5, "ab" * 10_000)]
    expected = []
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        token_counts = [counts[token] for token in [*words, None]]
        baseline = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        log_probs = lattice.word_log_probabilities(
            pa.array(words, pa.string()), model.trie, model.log_weights
        )
        score = (math.fsum(log_probs) + model.log_weights[lattice.END]) / math.log(10)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), baseline, score)
        )
    assert_same_rows(
        collect_sorted(
            language_model.score(documents(spark, rows), model, common_words)
        ),
        expected,
    )


def test_training_increases_likelihood_of_held_out_text(spark, model):
    text = generate_text(Random(3), 500)
    docs_df = documents(spark, [(1, text), (2, text[::-1])])
    untrained_model = language_model.fit(
        documents(spark, []), get_tokenizer_path(PIECE_BPE)
    )
    (_, untrained_score), _ = collect_sorted(
        language_model.score(docs_df, untrained_model), "doc_id", "score"
    )
    (_, trained_score), (_, reversed_score) = collect_sorted(
        language_model.score(docs_df, model), "doc_id", "score"
    )
    assert np.exp(model.log_weights).sum() == pytest.approx(1)
    assert (
        trained_score > 0.7 * untrained_score and trained_score > 0.7 * reversed_score
    )
    assert language_model.score(documents(spark, []), model).isEmpty()
