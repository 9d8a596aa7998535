"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Edges already reduced to local stars within tasks need few or no iterations, and a chain needs a
logarithmic number. Each step is a per-node minimum followed by a join with salted hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``centre``, the smallest node in its component. Centres get no row.

    ``input_edges`` must have two columns of node ids.
    """
    edges = _stored(input_edges)
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(edges, "centre")
        edges = _stored(large_star.select("node", F.coalesce("least", "centre")))
        small_star = _with_min_neighbour(edges, "node")
        edges = _stored(
            small_star.select(F.explode(F.array("node", "centre")), "least")
        )
    return edges


def with_component_id(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id (its smallest reachable node) from the output of ``connected_components``."""
    joined = lookup_join(df, components.toDF(node_col, output_col), [node_col], "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def _stored(edges: DataFrame) -> DataFrame:
    oriented = edges.toDF("a", "b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("centre")
    )
    return materialize(oriented.filter(F.col("node") != F.col("centre")).distinct())


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("centre")).toDF(join_key, "least")
    return lookup_join(edges, min_neighbours, [join_key], "left", sized_like=edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("centre", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").isEmpty()
