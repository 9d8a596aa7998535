"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration gives the nodes new pseudo-random ranks. Every node picks the lowest-ranked of itself and
its neighbours as its leader, and edges are rewritten to connect leaders. The graph shrinks by a constant
factor in expectation, so even a long path needs only O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.session import materialize


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each row with the connected component of its node.

    ``edges`` has two columns of nodes. Each component is identified by one of its nodes.
    """
    iterations = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(iterations))
        iterations.append((leaders, edges))
        edges = _materialize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders, edges), "b", leaders, edges
            )
        )

    labelled_df = df.withColumn(output_col, F.col(node_col))
    if not iterations:
        return labelled_df
    # Compose the mappings from the last (smallest) iteration, so each iteration's nodes are processed once.
    final_leaders, final_edges = iterations.pop()
    for leaders, edges in reversed(iterations):
        final_leaders = _replace_with_leaders(
            leaders, "leader", final_leaders, final_edges
        )
        final_edges = edges
    return _replace_with_leaders(labelled_df, output_col, final_leaders, final_edges)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    node_cols = edges.columns
    normalized_df = edges.select(
        F.least(*node_cols).alias("a"), F.greatest(*node_cols).alias("b")
    )
    return materialize(normalized_df.filter(F.col("a") != F.col("b")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame, edges: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their leaders, which were derived from ``edges``."""
    joined_df = lookup_join(
        df,
        leaders.select(F.col("node").alias(node_col), F.col("leader").alias("_leader")),
        [node_col],
        "left",
        sized_like=edges,
    )
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )
