"""Test that packed sequences contain every document token exactly once, with little padding."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollbook.llm import packing, packing_plan
from rollbook.llm.tokenizing import TOKEN_ID_DTYPE, tokenize
from rollbook.llm.vocabularies import WORD_BPE, get_tokenizer_path
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted

WINDOW, END = 512, 2
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ~ a~b ~~ 12 ΟΔΟΣ İ é ́x a\xa0b \x1c 🙂 <|endoftext|>",
    "a " * 511,
    "a " * 512,
]


def encode_texts(
    texts: list[str | None], tokenizer_name: str = WORD_BPE
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, END], TOKEN_ID_DTYPE).tobytes()
        for encoding in encodings
    ]


def tokenize_and_pack(spark, rows):
    return packing.pack(
        tokenize(documents(spark, rows), get_tokenizer_path(WORD_BPE), END, WINDOW),
        WINDOW,
    )


def reassemble_texts(chunks_df) -> list[bytes]:
    encoded_texts = []
    for _, doc_chunks in groupby(
        collect_sorted(
            chunks_df, "doc_id", "start", "length", "doc_tokens", "token_ids"
        ),
        lambda row: row[0],
    ):
        ids = b""
        for _, start, length, doc_tokens, token_ids in doc_chunks:
            assert (4 * start, 4 * length) == (len(ids), len(token_ids))
            ids += token_ids
        assert len(ids) == 4 * doc_tokens
        encoded_texts.append(ids)
    return encoded_texts


def test_chunks_reassemble_into_documents_and_sequences(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(200)) for _ in range(600)),
    ]
    texts += ["b " * 300] * 300
    chunks_df = tokenize_and_pack(spark, enumerate(texts)).cache()
    assert reassemble_texts(chunks_df) == encode_texts(texts)
    assert {step for (step,) in collect_sorted(chunks_df, "step")} == {
        "least_squares",
        "greedy",
        "cut",
    }

    sequences = {}
    for sequence_id, offset, token_ids in collect_sorted(
        chunks_df, "sequence_id", "offset", "token_ids"
    ):
        assert 4 * offset == len(sequences.setdefault(sequence_id, b""))
        sequences[sequence_id] += token_ids
    assert list(sequences) == list(range(len(sequences)))
    assert all(
        0.98 * 4 * WINDOW < len(ids) <= 4 * WINDOW
        for ids in list(sequences.values())[:-1]
    )
    padded = (
        ids if len(ids).bit_count() == 1 else ids.ljust(4 * WINDOW, b"\0")
        for ids in sequences.values()
    )
    assert collect_sorted(
        packing.build_sequences(chunks_df, WINDOW), "sequence_id", "token_ids"
    ) == list(enumerate(padded))
    chunks_df.unpersist()


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts(spark):
    tokenizer_name = "byte_bpe_50k.json"
    chunks_df = tokenize(
        documents(spark, enumerate(EDGE_CASE_TEXTS)),
        get_tokenizer_path(tokenizer_name),
        END,
        WINDOW,
    )
    assert reassemble_texts(chunks_df) == encode_texts(EDGE_CASE_TEXTS, tokenizer_name)


def test_pack_handles_duplicate_rows_null_ids_and_empty_input(spark):
    chunks_df = tokenize_and_pack(spark, [(1, "a"), (1, "a"), (None, "a")])
    doc_ids, sequence_ids, offsets = zip(
        *collect_sorted(chunks_df, "doc_id", "sequence_id", "offset")
    )
    assert (doc_ids, sequence_ids, sorted(offsets)) == (
        (None, 1, 1),
        (0, 0, 0),
        [0, 2, 4],
    )
    assert tokenize_and_pack(spark, []).isEmpty()


def test_pack_rejects_chunks_longer_than_window(spark):
    with pytest.raises(ValueError, match="between 1 and 4"):
        packing.pack(
            tokenize(
                documents(spark, [(1, "a b c d")]),
                get_tokenizer_path(WORD_BPE),
                END,
                WINDOW,
            ),
            4,
        )


@pytest.mark.parametrize(
    "histogram",
    [{2049: 7}, {1: 9000, 4096: 3}, {1365: 10, 1366: 5, 3000: 4, 1090: 9, 17: 40}],
)
def test_plan_places_every_chunk_without_overlap(histogram):
    intervals, counts = [], Counter()
    for run in packing_plan.plan_runs(histogram, 4096, depth=3):
        assert run.first_rank == counts[run.length]
        counts[run.length] += run.count
        starts = (
            run.origin + i // run.abreast * 4096 + i % run.abreast * run.length
            for i in range(run.count)
        )
        intervals += [(start, start + run.length) for start in starts]
    intervals.sort()
    assert counts == histogram
    assert all(
        0 <= start - end <= 45
        for (_, end), (start, _) in zip([(0, 0), *intervals], intervals)
    )


def test_least_squares_recovers_packing_patterns_from_histogram():
    histogram = {2400: 10**9, 1696: 10**9, 2000: 5, 1200: 5, 896: 5}
    runs = packing_plan.plan_runs(histogram, 4096, depth=3)
    assert {(run.length, run.count) for run in runs} == set(histogram.items())
    assert {run.step for run in runs} == {"least_squares"}


def test_least_squares_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((30, 200))
    target = rng.normal(1, 1, 30)
    solution = packing_plan.non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() == 0 < solution.max() and gradient.max() < 1e-6
    assert np.allclose(gradient[solution > 0], 0, atol=1e-6)
