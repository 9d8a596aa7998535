"""Test near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from rollbook.llm import near_duplicates, setsketch
from rollbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rollbook.llm.overlap import filter_link_candidates
from rollbook.llm.shingles import SimilarityConfig
from rollbook.llm.stars import connected_components
from tests.llm.corpora import documents, split_lowercase_words, generate_text
from tests.support import make_df, sort_rows, collect_sorted


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = {
        doc_id: build_shingles(split_lowercase_words(text))
        for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def generate_edge_case_texts() -> dict[int, str | None]:
    rng = Random(1)
    base_text, passage, long_text, chain_text = (
        generate_text(rng, num_words) for num_words in (150, 70, 40_000, 600)
    )
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "É",
        "é",
        "a b",
        "b a",
        "a\xa0b",
        "a a a a a",
        "a a a a a a",
    ]
    texts += [" ".join(unique_words[:size]) for size in (104, 79)] + [
        " ".join(unique_words[::-1][:size]) for size in (104, 78)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        apply_random_edits(rng, long_text, 3000),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 30))}" for _ in range(80)]
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 500, 10)
    ]
    texts += [generate_text(rng, 60)] * 150 + [
        generate_text(rng, 60) for _ in range(30)
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "block_bytes", [2**21, 150_000], ids=["whole groups", "groups in many tiles"]
)
def test_groups_match_brute_force(spark, spread_out, block_bytes):
    texts = generate_edge_case_texts()
    docs_df = documents(spark if block_bytes == 2**21 else spread_out, texts.items())
    assert collect_sorted(
        near_duplicate_groups(docs_df, block_bytes=block_bytes)
    ) == brute_force_clusters(texts)


def test_keeps_one_row_per_group_and_preserves_columns_and_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (2, "a b", "en"),
            (2, "a b", "en"),
            (3, "A  b"),
            (None, "a b"),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "lang") == [
        (None, None),
        (2, "en"),
        (4, None),
        (5, None),
    ]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the row count of each tile in each comparison pass."""
    sizes_by_pass = []
    original_links = near_duplicates._links

    def record_tile_sizes(tiles_df, similarity):
        sizes_by_pass.append(
            [
                row["count"]
                for row in tiles_df.groupBy("group", "tile").count().collect()
            ]
        )
        return original_links(tiles_df, similarity)

    monkeypatch.setattr(near_duplicates, "_links", record_tile_sizes)
    return sizes_by_pass


def test_prunes_candidates_that_only_share_a_passage(spark, tile_sizes):
    rng = Random(1)
    passage = generate_text(rng, 70)
    texts = [
        f"{passage} own{i} {generate_text(rng, rng.randint(18, 30))}"
        for i in range(2000)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate([*texts, f"{texts[7]} more"])), block_bytes=2**19
    )
    assert collect_sorted(groups_df.filter("NOT kept"), "doc_id", "component_id") == [
        (2000, 7)
    ]
    # Only the true near-duplicate pair may remain a candidate after the first pass.
    assert all(size <= 2 for sizes in tile_sizes[1:] for size in sizes)


@pytest.mark.parametrize(
    ("own_words", "hopeful"),
    [((10, 10, 11), [0, 1]), ((0, 20, 21), [0, 1]), ((11, 11), [])],
)
def test_candidate_filter_keeps_pairs_exactly_at_threshold(spark, own_words, hopeful):
    passage = [f"w{i}" for i in range(64)]
    texts = [
        " ".join(passage + [f"{doc_id}-{i}" for i in range(count)])
        for doc_id, count in enumerate(own_words)
    ]
    members_df = make_df(
        spark,
        "group BIGINT, doc_id BIGINT, label BIGINT",
        [(0, doc_id, doc_id) for doc_id in range(len(texts))],
    )
    candidates_df = filter_link_candidates(
        members_df,
        make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts)),
        SimilarityConfig(),
    )
    assert collect_sorted(candidates_df) == [(0, doc_id, doc_id) for doc_id in hopeful]


def test_duplicate_ids_form_one_node_without_inflating_tiles(spark, tile_sizes):
    text = generate_text(Random(1), 40)
    rows = [
        (2, "a b"),
        (3, "c d"),
        (5, "a b"),
        (5, "c d"),
        (5, None),
        *[(10, text)] * 3000,
        (11, f"{text} more"),
    ]
    counts_df = (
        near_duplicate_groups(documents(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert collect_sorted(counts_df) == [
        (2, 2, 1),
        (3, 2, 1),
        (5, 2, 3),
        (10, 10, 3000),
        (11, 10, 1),
    ]
    assert max(tile_sizes[0]) < 10


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = Random(1).sample(range(40), 40)
    edges_df = make_df(
        spark,
        "a BIGINT, b BIGINT",
        [*zip(nodes, nodes[1:]), (50, 50), (61, 60), (60, 61)],
    )
    assert collect_sorted(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 40)),
        (61, 60),
    ]


def random_set(rng: np.random.Generator, size: int) -> np.ndarray:
    return rng.integers(2**64, size=size, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    elements = random_set(np.random.default_rng(1), 5000)
    first, second, empty = (
        setsketch.sketch(subset, 240)
        for subset in (elements[:3000], elements[2000:], elements[:0])
    )
    assert (
        setsketch.merge(setsketch.merge(first, second), empty)
        == setsketch.sketch(elements, 240)
    ).all()


@pytest.mark.parametrize(
    ("shared", "only_first", "only_second"),
    [(300, 50, 50), (300, 100, 0), (100, 100, 300)],
)
def test_joint_estimate_is_unbiased_and_rejects_only_pairs_below_threshold(
    shared, only_first, only_second
):
    rng = np.random.default_rng(1)
    jaccard = shared / (shared + only_first + only_second)
    estimates = []
    for _ in range(200):
        elements = random_set(rng, only_first + shared + only_second)
        first, second = elements[: only_first + shared], elements[only_first:]
        registers = [setsketch.sketch(subset, 240) for subset in (first, second)]
        estimate = setsketch.JointEstimate(
            registers[0], first.size, registers[1][None], np.array([second.size])
        )
        assert estimate.allows(0.75, 1e-7)[0] == (jaccard >= 0.75)
        estimates.append(estimate.jaccard[0])
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(jaccard * (1 - jaccard) / 240)
