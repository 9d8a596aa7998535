"""Audits of the identity map and of PII stored outside it. The reports do not expose any PII."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import total
from rollbook.functions.text import fold, compact_join_key, strip
from rollbook.matching.learners import build_identity_index
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.joins import lookup_join, with_group_aggregates

# Free-text columns that tend to contain user-entered PII.
AUDITED_COLUMNS = (
    ("registrations", "telegram_username"),
    ("registrations", "highschool_name"),
    ("scores_raw", "learner_identifier"),
    ("ka_activity", "learner_identifier"),
    ("feedback", "learner_identifier"),
    ("feedback", "feedback_text"),
    ("rejects", "raw_row"),
)

_EMAIL_PATTERN = "[A-Za-z0-9]@[A-Za-z0-9]"


def find_identity_issues(
    identity_map: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return one row per learner id and integrity issue that could break joins on that id."""
    emails_df = identity_map.select(
        "learner_id",
        "email_canonical",
        F.lower(strip("email_canonical")).alias("canonical"),
    ).withColumn("proper_id", F.sha2("canonical", 256))
    # Group by digest rather than email, as the aggregates may be staged in unrestricted scratch space.
    identities_df = with_group_aggregates(
        emails_df, ["proper_id"], F.count("*").alias("owners")
    )
    registration_counts_df = registrations.groupBy("learner_id").count()
    checks = {
        "not_canonical": F.col("email_canonical") != F.col("canonical"),
        "hash_mismatch": F.col("learner_id") != F.col("proper_id"),
        "shared_email": F.col("owners") > 1,
        "never_registered": F.col("count").isNull(),
        "missing_from_map": F.col("owners").isNull(),
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return identities_df.join(registration_counts_df, "learner_id", "full").select(
        "learner_id",
        F.explode(findings).alias("finding"),
        F.zeroifnull("count").alias("registration_rows"),
    )


def count_pii_rows(
    tables: Mapping[str, DataFrame], identity_map: DataFrame
) -> DataFrame:
    """Count rows per audited column that contain an email address or equal a known email or name."""
    group_keys = ["table_name", "column_name"]
    values_df = union_all(
        tables[table].select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            fold(column).alias("folded"),
            F.col(column).rlike(_EMAIL_PATTERN).alias("has_address"),
        )
        for table, column in AUDITED_COLUMNS
    )
    join_key = compact_join_key(F.col("folded")).alias("key")
    value_counts_df = values_df.groupBy(*group_keys, join_key, "has_address").count()
    identity_index_df = build_identity_index(identity_map).select(
        join_key, "emails", "names"
    )
    joined_df = lookup_join(
        value_counts_df, identity_index_df, ["key"], "left", sized_like=identity_map
    )
    audited_columns_df = create_literal_df(
        identity_map.sparkSession,
        AUDITED_COLUMNS,
        "table_name STRING, column_name STRING",
    )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        union_all([joined_df, audited_columns_df])
        .groupBy(*group_keys)
        .agg(
            count_rows_where(F.col("key").isNotNull()).alias("filled"),
            count_rows_where(F.col("has_address")).alias("with_address"),
            count_rows_where(F.col("emails") > 0).alias("known_emails"),
            count_rows_where(F.col("names") > 0).alias("known_names"),
        )
    )
