"""Resolve user-entered emails and names to pseudonymous learner ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import fold
from rollbook.operators.frames import union_all, union_labelled
from rollbook.operators.joins import repartition_by_key, lookup_join, split_join
from rollbook.operators.near_text import find_fuzzy_pairs
from rollbook.operators.sizes import fits_broadcast
from rollbook.session import materialize
from rollbook.silver.feedback import ANONYMOUS


def build_identity_index(identity_map: DataFrame) -> DataFrame:
    """Return one row per normalized identifier (``folded``), with its email and name match counts.

    ``learner_id`` is set only for unambiguous matches. Email matches take precedence over name matches.
    """
    identifiers_df = identity_map.select(
        "learner_id",
        F.posexplode(F.array(fold("email_canonical"), fold("full_name_raw"))).alias(
            "kind", "folded"
        ),
    )
    is_email = F.col("kind") == 0
    email_count = F.col("emails")
    name_count = F.col("names")
    match_type = (
        F.when(email_count == 1, "email")
        .when((email_count == 0) & (name_count == 1), "name")
        .otherwise("ambiguous")
    )
    return (
        identifiers_df.filter(F.col("folded") != ANONYMOUS)
        .groupBy("folded")
        .agg(
            F.count_if(is_email).alias("emails"),
            F.count_if(~is_email).alias("names"),
            F.min_by("learner_id", "kind").alias("learner_id"),
        )
        .withColumn("match_type", match_type)
        .withColumn(
            "learner_id",
            F.when(F.col("match_type") != "ambiguous", F.col("learner_id")),
        )
    )


def build_learner_lookup(
    identity_map: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table from each unambiguous ``folded`` identifier to its ``learner_id``.

    ``aliases`` provides fallback mappings for identifiers missing from the identity map.
    If cached, the result is reused across ``with_learner_id`` calls.
    """
    lookup_df = build_identity_index(identity_map).select("folded", "learner_id")
    if aliases is not None:
        lookup_df = lookup_df.unionByName(
            aliases.join(lookup_df, "folded", "left_anti")
        )
    return repartition_by_key(lookup_df.dropna(), ["folded"])


def with_learner_id(
    df: DataFrame,
    identity_map: DataFrame,
    how: str = "inner",
    aliases: DataFrame | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Replace ``learner_identifier`` with ``learner_id``. A left join keeps the unresolved rows.

    With ``distinct``, rows are deduplicated on their raw values before identifiers are resolved.
    """
    lookup_df = build_learner_lookup(identity_map, aliases)
    keyed_df = df.withColumn("folded", fold("learner_identifier"))
    if fits_broadcast(
        identity_map if aliases is None else union_all([identity_map, aliases])
    ):
        resolved_df = (keyed_df.distinct() if distinct else keyed_df).join(
            F.broadcast(lookup_df), "folded", how
        )
    else:
        resolved_df = split_join(
            keyed_df, lookup_df, ["folded"], how, distinct=distinct
        )
    return resolved_df.drop("folded", "learner_identifier")


def resolve_identifiers(dfs: Iterable[DataFrame], identity_map: DataFrame) -> DataFrame:
    """Return each distinct identifier in ``dfs`` with its learner id, match type and occurrence count."""
    identifiers_df = (
        _union_identifiers(dfs)
        .filter(F.col("learner_identifier").isNotNull())
        .groupBy("learner_identifier")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("folded", fold("learner_identifier"))
    )
    is_anonymous = F.col("folded").isNull() | (F.col("folded") == ANONYMOUS)
    match_type = F.coalesce(
        F.when(is_anonymous, ANONYMOUS), "match_type", F.lit("none")
    )
    return lookup_join(
        identifiers_df,
        build_identity_index(identity_map),
        ["folded"],
        "left",
        sized_like=identity_map,
    ).select(
        "learner_identifier",
        "learner_id",
        match_type.alias("match_type"),
        "occurrences",
    )


def find_fuzzy_name_matches(
    dfs: Iterable[DataFrame], identity_map: DataFrame
) -> DataFrame:
    """For each input name missing from the identity map, find all learners whose name is at edit distance 1.

    Only name hashes are staged, so that no identity map data is written to general scratch storage.
    """
    normalized = F.col("folded")
    source = F.col("seen_as")
    name_hash = F.unhex(F.sha2(normalized, 256))
    learners_df = identity_map.select(
        "learner_id", fold("full_name_raw").alias("folded")
    )
    identifiers_by_source = {
        "typed": _union_identifiers(dfs).select(
            fold("learner_identifier").alias("folded")
        ),
        "email": identity_map.select(fold("email_canonical").alias("folded")),
        "name": learners_df,
    }
    identifiers_df = (
        union_labelled(identifiers_by_source, "seen_as", ["folded"])
        .groupBy("folded")
        .agg(
            F.bool_and(source == "typed").alias("is_unknown"),
            F.count_if(source == "name").alias("namesakes"),
        )
        .filter(
            (F.col("namesakes") > 0) | (F.col("is_unknown") & ~normalized.contains("@"))
        )
        .withColumn("key", name_hash)
    )
    unmatched_df = identifiers_df.filter(
        F.col("is_unknown") & (normalized != ANONYMOUS)
    ).selectExpr("key AS typed_key", "folded AS typed_name")
    known_names_df = identifiers_df.filter("namesakes > 0")

    # Match names before joining learners, so that duplicate names only fan out in the final join.
    candidate_count = F.sum("namesakes").over(Window.partitionBy("typed_key"))
    pairs_df = materialize(
        find_fuzzy_pairs(unmatched_df, known_names_df.select("key", "folded"))
        .join(known_names_df.select("key", "namesakes"), "key")
        .join(unmatched_df, "typed_key")
        .select("typed_name", "key", candidate_count.alias("candidates"))
    )
    keyed_df = learners_df.select("learner_id", name_hash.alias("key"))
    return lookup_join(keyed_df, pairs_df, ["key"]).select(
        "typed_name", "learner_id", "candidates"
    )


def _union_identifiers(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.select("learner_identifier") for df in dfs)
