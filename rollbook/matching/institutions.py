"""Cluster spelling variants of school names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import compact_join_key
from rollbook.gold.dimensions import extract_school_names
from rollbook.operators.components import with_component
from rollbook.operators.joins import with_group_aggregates
from rollbook.operators.near_text import find_fuzzy_edges
from rollbook.session import materialize


def build_institution_clusters(registrations: DataFrame) -> DataFrame:
    """Map each school name to a canonical name, the most frequent spelling in its cluster.

    Names are normalized to lowercase letters and digits, and linked if their edit distance is at most 1.
    Each connected component is a cluster. A name without letters or digits forms a singleton cluster.
    """
    normalized = F.col("plain")
    # The prefix is not alphanumeric, so this key cannot collide with a normalized name.
    fallback_key = F.concat(F.lit("#"), "institution_name")
    names_df = (
        extract_school_names(registrations)
        .groupBy("institution_name")
        .agg(F.count("*").alias("registration_rows"))
        .withColumn(
            "plain",
            F.regexp_replace(F.lower("institution_name"), r"[^\p{L}\p{Nd}]+", ""),
        )
        .withColumn(
            "node",
            compact_join_key(
                F.when(normalized == "", fallback_key).otherwise(normalized)
            ),
        )
    )
    edges_df = find_fuzzy_edges(
        names_df.filter(normalized != "").select("node", "plain").distinct()
    )
    clustered_df = materialize(
        with_component(names_df.drop("plain"), "node", edges_df, "cluster")
    )

    canonical_name = F.min(F.struct(-F.col("registration_rows"), "institution_name"))[
        "institution_name"
    ]
    return with_group_aggregates(
        clustered_df,
        ["cluster"],
        canonical_name.alias("canonical_name"),
        F.count("*").alias("spellings"),
    ).select("institution_name", "canonical_name", "spellings", "registration_rows")
