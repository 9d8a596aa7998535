"""Test pruned top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import norm_buckets
from rollbook.llm.top_k import quantize, top_inner_products
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, sort_rows, collect_sorted

VECTORS_DDL = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = (
            (sum(a * b for a, b in zip(query, vector)), -vec_id)
            for vec_id, vector in vectors.items()
        )
        scores = (
            (max(min(score, 2**63 - 1), -(2**63)), negated_id)
            for score, negated_id in scores
            if -negated_id != query_id
        )
        top_scores = sorted(scores, reverse=True)[:k]
        results += [
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in enumerate(top_scores, 1)
        ]
    return sort_rows(results)


def generate_skewed_vectors(count: int, dim: int) -> dict[int, list[int]]:
    rng = Random(1)
    scales = (rng.lognormvariate(2, 1) for _ in range(count))
    return {
        vec_id: [round(rng.gauss(0, scale)) for _ in range(dim)]
        for vec_id, scale in enumerate(scales)
    }


@pytest.mark.parametrize(("k", "shard_size"), [(5, 40), (20, 12), (500, 8192)])
def test_search_is_exact_with_ties_zeros_overflow_and_invalid_rows(
    spark, k, shard_size
):
    vectors = generate_skewed_vectors(200, 4) | dict.fromkeys(
        range(200, 300), [9, -9, 9, 9]
    )
    vectors |= {
        300: [0, 0, 0, 0],
        303: [],
        306: [7],
        309: [2**40, 1, 0, 0],
        310: [2**40, 3, 0, 0, 5],
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0}
    ignored_rows = [
        (None, [1, 1, 1, 1]),
        (600, None),
        (603, [1, None, 1, 1]),
        (0, vectors[0]),
    ]
    input_dfs = (
        with_clashing_columns(
            make_df(spark, VECTORS_DDL, [*vectors_by_id.items(), *ignored_rows])
        )
        for vectors_by_id in (queries, vectors)
    )
    result = top_inner_products(*input_dfs, k, block_size=50, shard_size=shard_size)
    assert collect_sorted(result) == brute_force_top_k(queries, vectors, k)


def test_norm_and_coordinate_pruning_skip_most_inner_products(monkeypatch):
    vectors = generate_skewed_vectors(3000, 3)
    pruning_stats = {}
    for name in ("_by_length", "_by_coordinates"):

        def prune_and_count(*args, name=name, prune=getattr(norm_buckets, name)):
            candidate_mask = prune(*args)
            pruning_stats[name] = pruning_stats.get(name, 0) + np.array(
                [candidate_mask.sum(), (~candidate_mask).sum()]
            )
            return candidate_mask

        monkeypatch.setattr(norm_buckets, name, prune_and_count)
    rows = [
        {
            "id": vec_id,
            "vector": vector,
            "norm": math.hypot(*vector),
            "floor": norm_buckets.NO_SCORE,
        }
        for vec_id, vector in vectors.items()
    ]
    hits = norm_buckets.search_tile(
        pa.Table.from_pylist(rows[:100]), pa.Table.from_pylist(rows), 60, True
    )

    expected = brute_force_top_k(dict(list(vectors.items())[:100]), vectors, 60)
    assert collect_sorted(hits) == sort_rows(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    assert len(pruning_stats) == 2 and all(
        pruned_count > 0 for _, pruned_count in pruning_stats.values()
    )
    assert (
        sum(candidate_count for candidate_count, _ in pruning_stats.values())
        < 0.3 * 100 * 3000
    )


@pytest.mark.parametrize(
    ("queries", "vectors"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_search_returns_no_rows_for_empty_input_or_self_match(spark, queries, vectors):
    assert top_inner_products(
        make_df(spark, VECTORS_DDL, queries), make_df(spark, VECTORS_DDL, vectors), 3
    ).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings = make_df(
        spark,
        "embedding ARRAY<FLOAT>",
        [([0.5, -0.001, None, math.nan, -math.inf, 3e38],)],
    )
    assert collect_sorted(embeddings.select(quantize("embedding", 64))) == [
        ([32, -1, None, None, None, 2**63 - 1],)
    ]
