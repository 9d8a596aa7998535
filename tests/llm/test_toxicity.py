"""Test the string kernel against subsequence enumeration and check held-out accuracy. The insults are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import queries, string_kernel, toxicity
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import data_dir, make_df, collect_sorted

INSULTS = ["dunderhead", "nitwit", "blockhead", "scoundrel"]
LABELS_DDL = "doc_id BIGINT, toxic INT"


def subsequences(word: str) -> Counter:
    padded, weights = f" {word} ", []
    for length in string_kernel.SUBSEQUENCE_LENGTHS:
        for indices in combinations(range(len(padded)), length):
            if (
                skipped := indices[-1] - indices[0] + 1 - length
            ) <= string_kernel.MAX_SKIPPED:
                weights.append(
                    ("".join(padded[i] for i in indices), string_kernel.DECAY**skipped)
                )
    features = Counter()
    norm = sum(weight**2 for _, weight in weights) ** 0.5
    for subsequence, weight in weights:
        features[subsequence] += weight / norm
    return features


def test_kernel_and_svm_margins_match_subsequence_enumeration():
    words = ["nitwit", "nixtwit", "wit", "a", "", "banana", "naïve🙂"]
    features = list(map(subsequences, words))
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    )
    assert np.allclose(string_kernel.kernel(pa.array(words), pa.array(words)), expected)
    svm = string_kernel.KernelSVM(pa.array(words), np.arange(-3.0, 4.0), 0.5)
    assert np.allclose(
        svm.margins(pa.array(words)), expected @ svm.coefficients + 0.5, atol=1e-5
    )


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    rng, rows = Random(1), []
    for i in range(600):
        word = rng.choice(
            INSULTS
            if i % 4 == 0
            else ["head", "block", "with", "under", "sound", "you"]
        )
        rows.append(
            {
                "text": f"{generate_text(rng, 5)} {word} {generate_text(rng, 4)}.",
                "toxic": int(word in INSULTS),
            }
        )
    return toxicity.fit(
        pa.Table.from_pylist([*rows, {"text": "z" * 50_000, "toxic": 0}])
    )


def test_flags_obfuscated_insults_at_any_position_but_not_benign_substrings(
    spark, model
):
    long_text = generate_text(Random(2), 100_000)
    toxic = [
        "You NITWIT!",
        "n.i.t.w.i.t",
        "you n i t w i t, go",
        "dunderxhead",
        "scouundrel",
        f"{long_text} blockhead",
    ]
    clean = [None, "", "?!", "a block with a head", "x" * 300_000, long_text, long_text]
    scored_df = toxicity.with_toxicity(
        documents(spark, enumerate(toxic + clean)), model
    )
    _, predicted, scores = zip(
        *collect_sorted(scored_df, "doc_id", "predicted", "score")
    )
    assert predicted == (1,) * len(toxic) + (0,) * len(clean)
    assert (
        0 <= min(scores) == scores[len(toxic)]
        and max(scores) <= 1
        and scores[-1] == scores[-2]
    )
    assert toxicity.with_toxicity(documents(spark, []), model).isEmpty()


def test_flags_space_split_insults_only_within_a_sentence(spark, model):
    texts = ["you scou ndrel", "dunde rhead", "bloc khead", "bloc. khead"]
    scored_df = toxicity.with_toxicity(documents(spark, enumerate(texts)), model)
    assert collect_sorted(scored_df, "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_learns_toxic_phrase_of_benign_words(spark):
    # The phrase is synthetic, and each of its words is equally frequent in both classes.
    rng, rows = Random(1), []
    for i in range(600):
        middle = (
            f"soggy turnip {generate_text(rng, 2)}"
            if i % 4 == 0
            else f"soggy {generate_text(rng, 2)} turnip"
        )
        rows.append(
            {
                "text": f"{generate_text(rng, 5)} {middle} {generate_text(rng, 4)}.",
                "toxic": int(i % 4 == 0),
            }
        )
    texts = [
        "You soggy turnip!",
        "a turnip in soggy soil",
        "It was soggy. Turnip fields flooded.",
    ]
    scored_df = toxicity.with_toxicity(
        documents(spark, enumerate(texts)), toxicity.fit(pa.Table.from_pylist(rows))
    )
    assert collect_sorted(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0), (2, 0)]


def test_learns_rare_insults_among_many_frequent_ones():
    # Generate words from three disjoint alphabets so the groups do not resemble each other.
    rng = Random(1)
    common, rare, benign = (
        ["".join(rng.choices(alphabet, k=9)) for _ in range(size)]
        for alphabet, size in (
            ("abcdef", 1100),
            ("αβγδ", 200),
            ("ghijklmnopqrstuvwxyz", 3000),
        )
    )
    rows = [{"text": word, "toxic": 1} for word in 2 * common + rare]
    rows += [{"text": word, "toxic": 0} for word in benign]
    svm = toxicity.fit(pa.Table.from_pylist(rows)).machine
    assert (
        svm.margins(pa.array(benign)).max()
        < 0
        < svm.margins(pa.array(common + rare)).min()
    )


def test_sample_size_is_capped_per_class(spark):
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(300)]
    docs = documents(
        spark,
        [
            *rows,
            *rows,
            (300, None),
            (301, "x" * 300),
            (None, "no id"),
            (302, "no label"),
        ],
    )
    labels = with_clashing_columns(
        make_df(
            spark,
            LABELS_DDL,
            [*((doc_id, doc_id % 2) for doc_id in range(302)), (302, None)],
        )
    )
    for limits, expected_size in (
        ({"max_bytes": 1000}, 100),
        ({"max_texts": 1000, "max_bytes": 1199}, 119),
    ):
        assert Counter(
            toxicity.sample_labelled_texts(docs, labels, **limits)["toxic"].to_pylist()
        ) == {0: expected_size, 1: expected_size}
    assert toxicity.sample_labelled_texts(docs, labels, max_texts=5).num_rows <= 10


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0)], [(1, 0), (2, 1)]],
    ids=["none", "one class", "no toxic words"],
)
def test_flags_nothing_without_training_text_for_both_classes(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, "")])
    model = toxicity.fit(
        toxicity.sample_labelled_texts(docs, make_df(spark, LABELS_DDL, labels))
    )
    assert collect_sorted(toxicity.with_toxicity(docs, model), "predicted") == [
        (0,),
        (0,),
    ]


def test_held_out_precision_and_recall_meet_threshold(spark):
    dataset_dir = data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted(
            scored_df.join(queries.read_table(spark, dataset_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )
