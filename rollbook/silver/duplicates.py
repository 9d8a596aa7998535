"""Deduplication across files: returning applicants, corrected sheets and reloaded files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.dedup import deduplicate_loads, deduplicate_by_max
from rollbook.operators.frames import union_labelled
from rollbook.operators.ranking import with_row_number
from rollbook.session import map_concurrently
from rollbook.sources.tables import LINEAGE_COLUMNS, MEASURES, Table
from rollbook.sources.warehouse import Warehouse

# The most recently ingested score row takes precedence; the other columns are tie-breakers.
LATEST_SCORE_ORDER = ("ingestion_time", "source_file", *MEASURES)

_FILTER_BY_POLICY = {"flag": "true", "first": "is_first", "latest": "is_latest"}


def submitted_at() -> Column:
    """Return the registration time, falling back to the ingestion time if the form has none."""
    return F.coalesce("start_time", "ingestion_time")


def has_measure() -> Column:
    return F.coalesce(*MEASURES).isNotNull()


def content(df: DataFrame) -> DataFrame:
    """Drop the ingestion time and lineage columns from Silver rows."""
    return df.drop("ingestion_time", *LINEAGE_COLUMNS)


def deduplicate_by_content(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a Silver table after dropping load metadata."""
    return content(df).distinct()


def submissions(
    registrations: DataFrame, policy: Literal["flag", "first", "latest"] = "flag"
) -> DataFrame:
    """Number each learner's distinct submissions chronologically and keep all, the first or the latest."""
    if policy not in _FILTER_BY_POLICY:
        raise ValueError(
            f"The policy must be one of {sorted(_FILTER_BY_POLICY)}, not {policy!r}."
        )
    distinct_df = registrations.groupBy(
        "learner_id", "source_file", "registration_id"
    ).agg(F.min(submitted_at()).alias("submitted_at"))
    order_by = ["submitted_at", "source_file", "registration_id"]
    submission_no = F.col("submission_no")
    numbered_df = with_row_number(
        distinct_df,
        ["learner_id"],
        order_by,
        "submission_no",
        "submissions",
        sized_like=registrations,
    )
    return (
        numbered_df.withColumns(
            {
                "is_first": submission_no == 1,
                "is_latest": submission_no == F.col("submissions"),
            }
        )
        .drop("submissions")
        .filter(_FILTER_BY_POLICY[policy])
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest row with a non-null measure per learner identifier, cohort label and field.

    ``dropped_rows`` is the number of rows it supersedes.
    """
    keys = ["learner_identifier", "cohort", "field"]
    scored_df = scores.filter(has_measure()).select(
        *keys, *MEASURES, "source_file", "ingestion_time"
    )
    latest_df = deduplicate_by_max(
        scored_df, keys, LATEST_SCORE_ORDER, count_as="candidates"
    )
    return latest_df.withColumn("dropped_rows", F.col("candidates") - 1).drop(
        "candidates"
    )


def rewrite_deduplicated(
    silver_tables: Mapping[Table, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Overwrite each table with its DataFrame, dropping rows that differ only by a later ingestion time.

    Returns each file's row counts before and after deduplication.
    """

    def rewrite_table(table: Table) -> DataFrame:
        before_df = silver_tables[table]
        after_df = warehouse.replace(table, deduplicate_loads(before_df))
        retained_df = after_df.select(
            "source_file", F.col("ingestion_time").alias("kept_at")
        )
        return before_df.select("source_file").unionByName(
            retained_df, allowMissingColumns=True
        )

    results_by_table = map_concurrently(warehouse.spark, rewrite_table, silver_tables)
    return (
        union_labelled(
            {table.name: df for table, df in results_by_table.items()}, "table_name"
        )
        .groupBy("table_name", "source_file")
        .agg(
            F.count_if(F.col("kept_at").isNull()).alias("rows_before"),
            F.count("kept_at").alias("rows_after"),
            F.max("kept_at").alias("last_kept_at"),
        )
    )
