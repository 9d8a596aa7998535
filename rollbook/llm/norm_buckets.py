"""Per-task top-k inner-product search over buckets of similar norm, scanned in descending norm order.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). In a bucket with maximum norm ``l``, a
vector can reach a query's k-th best score only if its cosine similarity to the query is at least the
local threshold ``score / (|query| * l)``. If the threshold exceeds 1, the bucket is skipped. If it is high, few
directions qualify and coordinate-based pruning removes most vectors. Otherwise only norm-based pruning helps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.words import concat_ranges

HITS_DDL = "query_id BIGINT, vec_id BIGINT, score BIGINT"
NO_SCORE = np.iinfo(np.int64).min

# Tolerance on the pruning bounds, so that rounding errors never drop a tied candidate.
SLACK = 1e-6

_QUERIES_AT_ONCE = 512
_BUCKET_SIZES = (64, 1024)
_LENGTH_RATIO = 0.9
_COORDINATE_PRUNING_FROM = 0.9
_FOCUS_COORDINATES = 5


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> Vectors:
        lists = table["vector"].combine_chunks()
        values = np.zeros((len(lists), dim), np.int64)
        values[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten().to_numpy()
        )
        return cls(table["id"].to_numpy(), values, table["norm"].to_numpy())

    def __getitem__(self, index: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[index], self.values[index], self.norms[index])

    def directions(self) -> np.ndarray:
        return np.clip(self.values / np.maximum(self.norms, 1)[:, None], -1, 1)


def search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` candidates for each query among those that score at least its ``floor``."""
    hits = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        buckets = list(
            _split_by_norm(
                Vectors.of(candidates.sort_by([("norm", "descending")]), dim)
            )
        )
        for start in range(0, queries.num_rows, _QUERIES_AT_ONCE):
            batch = queries.slice(start, _QUERIES_AT_ONCE)
            hits.append(
                _search(
                    Vectors.of(batch, dim),
                    batch["floor"].to_numpy().copy(),
                    buckets,
                    k,
                    exclude_self,
                )
            )
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _split_by_norm(sorted_vectors: Vectors) -> Iterator[Vectors]:
    start, negated_norms = 0, -sorted_vectors.norms
    while start < negated_norms.size:
        n_similar = (
            np.searchsorted(
                negated_norms, _LENGTH_RATIO * negated_norms[start], "right"
            )
            - start
        )
        size = int(np.clip(n_similar, *_BUCKET_SIZES))
        yield sorted_vectors[start : start + size]
        start += size


def _search(
    queries: Vectors,
    min_scores: np.ndarray,
    buckets: list[Vectors],
    k: int,
    exclude_self: bool,
) -> np.ndarray:
    top_hits = np.empty((3, 0), np.int64)
    for bucket in buckets:
        thresholds = (
            min_scores / np.maximum(queries.norms * bucket.norms[0], SLACK) - SLACK
        )
        if (thresholds > 1).all():
            break
        use_coordinates = thresholds >= _COORDINATE_PRUNING_FROM
        hits = [top_hits]
        for mask, prune in (
            (~use_coordinates, _by_length),
            (use_coordinates & (thresholds <= 1), _by_coordinates),
        ):
            if (rows := np.flatnonzero(mask)).size:
                candidate_mask = prune(queries[rows], thresholds[rows], bucket)
                if exclude_self:
                    candidate_mask &= queries.ids[rows, None] != bucket.ids
                row, vec_id, score = _verify_candidates(
                    queries[rows], min_scores[rows], bucket, candidate_mask, k
                )
                hits.append(np.stack([rows[row], vec_id, score]))
        top_hits, ranks = _select_top_k(np.concatenate(hits, axis=1), k)
        min_scores[top_hits[0, ranks == k - 1]] = top_hits[2, ranks == k - 1]
    return np.stack([queries.ids[top_hits[0]], top_hits[1], top_hits[2]])


def _by_length(_queries: Vectors, local: np.ndarray, bucket: Vectors) -> np.ndarray:
    return bucket.norms >= local[:, None] * bucket.norms[0]


def _by_coordinates(queries: Vectors, local: np.ndarray, bucket: Vectors) -> np.ndarray:
    """Prune by coordinate: two vectors' angles to an axis differ by at most the angle between the vectors."""
    directions = queries.directions()
    bucket_angles = np.arccos(bucket.directions()).T
    max_angle = np.arccos(local)[:, None]
    mask = np.ones((local.size, bucket.ids.size), bool)
    for axis in np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES].T:
        mask &= (
            np.abs(
                bucket_angles[axis]
                - np.arccos(directions[np.arange(axis.size), axis])[:, None]
            )
            <= max_angle
        )
    return mask


def _verify_candidates(
    queries: Vectors,
    min_scores: np.ndarray,
    bucket: Vectors,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row, vector id and exact score of each candidate pair that may enter the top ``k``."""
    is_candidate = candidate_mask.any(axis=0)
    bucket = bucket[is_candidate]
    candidate_mask = candidate_mask[:, is_candidate]
    scores = np.where(
        candidate_mask, _inner_products(queries, bucket, candidate_mask), NO_SCORE
    )
    if (min_scores == NO_SCORE).any() and bucket.ids.size > k:
        min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(candidate_mask & (scores >= min_scores[:, None]))
    return row, bucket.ids[column], scores[row, column]


def _inner_products(
    queries: Vectors, bucket: Vectors, candidate_mask: np.ndarray
) -> np.ndarray:
    if queries.norms.max() * bucket.norms.max(initial=0) >= 2.0**52:
        exact_products = queries.values.astype(object) @ bucket.values.astype(object).T
        return np.clip(exact_products, NO_SCORE, np.iinfo(np.int64).max).astype(
            np.int64
        )
    if np.count_nonzero(candidate_mask) * queries.values.shape[1] < candidate_mask.size:
        products, (row, column) = np.zeros(candidate_mask.shape, np.int64), np.nonzero(
            candidate_mask
        )
        products[row, column] = np.einsum(
            "ij,ij->i", queries.values[row], bucket.values[column]
        )
        return products
    # Partial sums are bounded by the product of the norms, so float64 represents them exactly.
    return (queries.values.astype(float) @ bucket.values.astype(float).T).astype(
        np.int64
    )


def _select_top_k(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    counts = np.bincount(hits[0])
    ranks = concat_ranges(np.zeros_like(counts), counts)
    return hits[:, ranks < k], ranks[ranks < k]
