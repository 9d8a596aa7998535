"""Exact maximum inner product search (MIPS) for any number of queries and vectors.

Vectors are sharded by norm. Searching the highest-norm shard gives each query a lower bound on its k-th
score, which is used to prune shards whose norms are too small to reach it. Neither side is broadcast:
a task processes one block of queries against one shard and returns at most k rows per query.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.norm_buckets import HITS_DDL, NO_SCORE, SLACK, search_tile
from rollbook.llm.tasks import ship_package
from rollbook.operators.ranking import with_position
from rollbook.operators.sizes import get_shuffle_partitions
from rollbook.session import materialize


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    block_size: int = 8192,
    shard_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` vectors, or all if there are fewer, as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and ``exclude_self``
    excludes matches on the query's own id. Rows with a null id, vector or component are dropped, and rows
    are deduplicated by id, keeping the greatest vector. Shorter vectors are treated as zero-padded.
    Scores are clamped to the 64-bit range. If either input is empty, so is the result. Other
    columns are ignored.
    """
    ship_package(vectors.sparkSession)
    queries = materialize(_prepare_vectors(queries))
    vectors = materialize(_prepare_vectors(vectors))
    ranked = with_position(vectors, [F.desc("norm"), "id"], "place")
    shards = materialize(
        ranked.withColumn("shard", F.floor((F.col("place") - 1) / shard_size))
    )
    norm_bounds = _shard_norm_bounds(shards)
    n_blocks = max(math.ceil(queries.count() / block_size), 1)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_tile(block, shard, k, exclude_self)

    def search_shards(routed_queries: DataFrame, target_shards: DataFrame) -> DataFrame:
        inputs = (
            routed_queries.withColumn(
                "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
            ),
            target_shards.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
            ),
        )
        # Tiles are compute-heavy for their size, so small partitions must not be coalesced.
        left, right = (
            df.repartition(get_shuffle_partitions(df), "shard", "block")
            for df in inputs
        )
        return (
            left.groupBy("shard", "block")
            .cogroup(right.groupBy("shard", "block"))
            .applyInArrow(search, HITS_DDL)
        )

    unbounded = queries.withColumns(
        {"shard": F.lit(0).cast("long"), "floor": F.lit(NO_SCORE)}
    )
    hits = search_shards(unbounded, shards.filter("shard = 0"))
    if norm_bounds:
        hits = materialize(hits)
        routed_queries = _route_to_remaining_shards(queries, hits, norm_bounds, k)
        is_candidate_shard = F.col("shard").between(
            1, routed_queries.agg(F.max("shard")).scalar()
        )
        hits = hits.union(
            search_shards(routed_queries, shards.filter(is_candidate_shard))
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<bigint>")
    )
    valid_df = df.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm))
    )


def _shard_norm_bounds(shards: DataFrame) -> list[tuple[float, int]]:
    """Bucket shards after the first by max norm in 1% steps, and return each bucket's max norm and last shard.

    The collect is bounded: 64-bit components allow only a few thousand buckets, regardless of shard count.
    """
    max_norms = (
        shards.filter("shard > 0").groupBy("shard").agg(F.max("norm").alias("norm"))
    )
    buckets = max_norms.groupBy(F.floor(100 * F.log1p("norm"))).agg(
        F.max("norm"), F.max("shard")
    )
    return sorted((norm, shard) for _, norm, shard in buckets.collect())


def _route_to_remaining_shards(
    queries: DataFrame, hits: DataFrame, norm_bounds: list[tuple[float, int]], k: int
) -> DataFrame:
    lower_bounds = hits.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    bounded = queries.join(lower_bounds, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(NO_SCORE))
    )

    def shard_if_candidate(norm: Column, shard: Column) -> Column:
        return F.when(
            norm * F.col("norm") * (1 + SLACK) >= F.col("floor"), shard.cast("long")
        )

    norms, last_shards = (F.lit(list(values)) for values in zip(*norm_bounds))
    max_shard = F.array_max(F.zip_with(norms, last_shards, shard_if_candidate))
    return bounded.withColumn("shard", F.explode(F.sequence(F.lit(1), max_shard)))
