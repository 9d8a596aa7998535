"""Reprocess registrations that were quarantined because of a missing email.

The loader reads one email column per file. An applicant who left it empty may have entered an
address in another column, which can be recovered because the quarantine stores the full raw row.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import with_role_columns
from rollbook.bronze.layouts import with_clean_header
from rollbook.functions.paths import program_of
from rollbook.functions.text import cut, filled, pseudonym
from rollbook.functions.times import utc_timestamp_literal
from rollbook.operators.joins import lookup_join
from rollbook.session import run_concurrently
from rollbook.silver.identity import to_identity_map_rows, select_latest_candidates
from rollbook.silver.loader import INVALID_EMAIL
from rollbook.silver.registrations import (
    EMAIL_NAMES,
    FORM,
    UNKNOWN_COHORT,
    clean_submissions,
)
from rollbook.sources.tables import IDENTITY_MAP, REGISTRATIONS, SILVER, Table
from rollbook.sources.warehouse import Warehouse

RECOVERED = "recovered"
STILL_INVALID = "still_invalid"
UNREADABLE = "unreadable"

_OUTCOME_DDL = """source_file STRING, form_id STRING, outcome STRING NOT NULL, learner_id STRING,
    first_rejected_at TIMESTAMP NOT NULL"""

RECOVERED_ROWS = Table(
    SILVER,
    "registrations_recovered",
    f"{_OUTCOME_DDL}, header ARRAY<STRING> NOT NULL, cells ARRAY<STRING> NOT NULL, row_idx BIGINT",
)
UNRECOVERED_ROWS = Table(
    SILVER, "registrations_unrecovered", f"{_OUTCOME_DDL}, raw_row STRING"
)

# Captures the JSON text up to the next number outside a string (group 1) and that number (group 2).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_DIGEST_DIGITS = 16


def retry_rejects(rejects_df: DataFrame) -> DataFrame:
    """Return each distinct ``invalid_email`` reject with its ``outcome`` after checking all email columns.

    ``header`` and ``cells`` hold the row in the registration loader's input format. The recovered
    address is prepended so that it takes precedence.
    """
    row_idx = (
        F.col("row_idx")
        if "row_idx" in rejects_df.columns
        else F.lit(None).cast("long")
    )
    deduplicated_df = (
        rejects_df.filter(F.col("reject_reason") == INVALID_EMAIL)
        .groupBy("source_file", "raw_row")
        .agg(
            F.min("ingestion_time").alias("first_rejected_at"),
            F.min(row_idx).alias("row_idx"),
        )
    )
    outcome = (
        F.when(F.col("members").isNull(), UNREADABLE)
        .when(F.col("email").isNull(), STILL_INVALID)
        .otherwise(RECOVERED)
    )
    return (
        deduplicated_df.withColumn("members", _parse_json_object(F.col("raw_row")))
        .withColumn(
            "texts",
            F.when(
                F.col("members").isNotNull(), _parse_json_as_strings(F.col("raw_row"))
            ),
        )
        .withColumn("email", F.coalesce(*map(_get_email, EMAIL_NAMES)))
        .select(
            "source_file",
            F.coalesce(
                *(F.try_element_at("texts", F.lit(name)) for name in ("ID", "Id"))
            ).alias("form_id"),
            outcome.alias("outcome"),
            pseudonym("email").alias("learner_id"),
            "first_rejected_at",
            "raw_row",
            "row_idx",
            F.array_prepend(F.map_keys("texts"), EMAIL_NAMES[0]).alias("header"),
            F.array_prepend(F.map_values("texts"), F.col("email")).alias("cells"),
        )
    )


def store_retried(retried_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage recovered rows for loading, keep the rest in quarantine, and return all outcomes."""
    is_recovered = F.col("outcome") == RECOVERED
    recovered_df, unrecovered_df = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, RECOVERED_ROWS, retried_df.filter(is_recovered)),
            partial(
                warehouse.replace, UNRECOVERED_ROWS, retried_df.filter(~is_recovered)
            ),
        ],
    )
    return recovered_df.drop("header", "cells", "row_idx").unionByName(
        unrecovered_df.drop("raw_row")
    )


def load_recovered(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Append the staged recovered rows that are missing from Silver and return the written rows.

    Each row inherits the cohort of the other rows from its file. New learners are inserted into the
    identity map; existing ones are not updated because their later submissions are more current. A
    missing form ID falls back to the row index or, for historical rows without one, a content hash.
    """
    submission_key = ["source_file", "registration_id", "learner_id"]
    silver_df = warehouse.read(REGISTRATIONS).select(*submission_key, "cohort_name")
    recovered_df = (
        warehouse.read(RECOVERED_ROWS).dropna(subset="source_file").drop("form_id")
    )
    existing_df = lookup_join(
        silver_df, recovered_df.select("source_file").distinct(), ["source_file"]
    )
    cohorts_df = existing_df.groupBy("source_file").agg(
        F.min("cohort_name").alias("cohort_name")
    )
    enriched_df = lookup_join(
        with_clean_header(recovered_df),
        cohorts_df,
        ["source_file"],
        "left",
        sized_like=recovered_df,
    ).withColumns(
        {
            "positions": FORM.positions(),
            "program_selection": program_of("source_file"),
            "cohort_name": F.coalesce("cohort_name", F.lit(UNKNOWN_COHORT)),
            "arrived_at": F.col("first_rejected_at"),
        }
    )
    content_hash = cut(
        F.sha2(F.to_json(F.struct("header", "cells")), 256), _DIGEST_DIGITS
    )
    form_id = F.coalesce(
        filled("form_id"), F.col("row_idx").cast("string"), content_hash
    )
    cleaned_df = clean_submissions(
        with_role_columns(enriched_df, FORM).withColumn("form_id", form_id)
    )

    warehouse.insert_new(
        IDENTITY_MAP,
        to_identity_map_rows(select_latest_candidates(cleaned_df), run_time),
    )
    missing_df = cleaned_df.join(
        existing_df.select(*submission_key).distinct(), submission_key, "left_anti"
    )
    return warehouse.append(
        REGISTRATIONS,
        missing_df.withColumn("ingestion_time", utc_timestamp_literal(run_time)),
    )


def _parse_json_object(text: Column) -> Column:
    """Parse ``text`` into a map, or return null if it is not exactly one complete JSON object."""
    # Spark ignores anything after the first JSON value, so wrap the text in an array followed by a sentinel.
    # The sentinel is the text's own hash, which the text cannot contain, so it is parsed as the second
    # element only if the text is exactly one value.
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"'), sentinel, F.lit('":0}]'))
    objects = F.from_json(
        wrapped, "array<map<string,variant>>", {"allowSingleQuotes": "false"}
    )
    return F.when(
        F.array_contains(F.map_keys(F.get(objects, 1)), sentinel), F.get(objects, 0)
    )


def _parse_json_as_strings(text: Column) -> Column:
    """Parse a JSON object into a map of strings, quoting numbers first so Spark does not reformat them."""
    return F.from_json(
        F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), "map<string,string>"
    )


def _get_member(name: str) -> Column:
    return F.try_element_at("members", F.lit(name))


def _get_email(name: str) -> Column:
    text = F.when(
        F.schema_of_variant(_get_member(name)) == "STRING",
        _get_member(name).cast("string"),
    )
    return F.when(text.contains("@"), text)
