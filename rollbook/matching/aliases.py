"""Resolve user names to learners using the emails they appear with in score sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.functions.text import fold
from rollbook.operators.components import with_component
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize
from rollbook.silver.feedback import ANONYMOUS
from rollbook.silver.scores import SCORE_SHEET
from rollbook.sources.tables import SECURE, Table

MAX_EMAILS_PER_LOGIN = 5

ALIAS_MAP = Table(
    SECURE,
    "alias_map",
    "folded STRING NOT NULL, learner_id STRING NOT NULL",
    key=("folded",),
)


def build_alias_groups(
    exports: Exports, identity_map: DataFrame, max_emails: int = MAX_EMAILS_PER_LOGIN
) -> DataFrame:
    """Return every email and user name in the score sheets with its alias group and learner id.

    Aliases on the same row are linked, and each connected component is a group. A user name seen with
    more than ``max_emails`` emails is treated as a shared login, such as a classroom's, and is not linked.
    """
    email = F.when(F.col("email").contains("@"), F.concat(F.lit("email:"), "email"))
    pairs_df = materialize(
        exports.of(SCORE_SHEET.any_header("email", "user_name"))
        .read(clean=fold)
        .select(
            email.alias("email"), F.concat(F.lit("user:"), "user_name").alias("user")
        )
        .distinct()
    )

    # Assign each user name to the group of its lexicographically first email. Only emails that share
    # a user name then need edges, which makes the graph much smaller.
    anchors_df = (
        pairs_df.filter(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.when(F.count("email") <= max_emails, F.min("email")).alias("anchor"))
    )
    edges_df = lookup_join(
        pairs_df.dropna(), anchors_df.dropna(), ["user"], sized_like=pairs_df
    )
    emails_df = (
        pairs_df.selectExpr("email AS alias", "email AS node").dropna().distinct()
    )
    users_df = anchors_df.selectExpr(
        "`user` AS alias", "coalesce(anchor, `user`) AS node"
    )
    aliases_df = materialize(
        with_component(
            emails_df.union(users_df),
            "node",
            edges_df.select("email", "anchor"),
            "person",
        )
    )

    email_lookup_df = identity_map.groupBy(
        F.concat(F.lit("email:"), "email_canonical").alias("alias")
    ).agg(F.min("learner_id").alias("learner_id"))
    groups_df = (
        aliases_df.join(email_lookup_df, "alias", "left")
        .groupBy("person")
        .agg(
            F.min("alias").alias("group_alias"),
            F.count("*").alias("group_size"),
            F.min("learner_id").alias("learner_id"),
        )
    )
    return lookup_join(aliases_df, groups_df, ["person"], sized_like=aliases_df).drop(
        "person", "node"
    )


def alias_map(alias_groups: DataFrame) -> DataFrame:
    """Map each normalized identifier to a learner id, preferring email matches over user name matches."""
    identifier = F.substr("alias", F.instr("alias", ":") + 1)
    return (
        alias_groups.filter(F.col("learner_id").isNotNull() & (identifier != ANONYMOUS))
        .groupBy(identifier.alias("folded"))
        .agg(F.min_by("learner_id", "alias").alias("learner_id"))
    )
