"""The restricted identity map: the only table that links a learner id to an email and a name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.functions.text import filled
from rollbook.functions.times import utc_timestamp_literal
from rollbook.operators.dedup import deduplicate_by_max
from rollbook.operators.digests import pack_digests, unpack_digests
from rollbook.operators.merge import get_rows_to_upsert, keep_stored
from rollbook.silver.registrations import FORM, identity_columns
from rollbook.sources.tables import IDENTITY_MAP
from rollbook.sources.warehouse import Warehouse

# A candidate record holds the identity fields from one submission, plus their lineage.
CANDIDATE_COLUMNS = (
    "learner_id",
    "email_canonical",
    "full_name_raw",
    "arrived_at",
    "source_file",
    "row_idx",
)


def identity_claims(exports: Exports) -> DataFrame:
    """Extract a candidate identity record from each registration that has an email."""
    registrations_df = exports.of(FORM.any_header("email", "full_name")).read(
        "arrived_at", clean=filled
    )
    return registrations_df.filter(F.col("email").isNotNull()).select(
        *identity_columns(), "arrived_at", "source_file", "row_idx"
    )


def select_latest_candidates(candidates: DataFrame) -> DataFrame:
    """Select each learner's first row in their latest file, as if the files were merged sequentially."""
    return deduplicate_by_max(
        candidates.select(*CANDIDATE_COLUMNS), ["learner_id"], _precedence()
    )


def filter_superseding_candidates(
    previous_candidates: DataFrame, latest_candidates: DataFrame
) -> DataFrame:
    """Keep a batch's candidates that belong to a new learner or supersede the learner's previous candidate."""
    precedence = F.struct(*_precedence())
    previous_df = previous_candidates.select("learner_id", precedence.alias("to_beat"))
    joined_df = latest_candidates.join(previous_df, "learner_id", "left")
    return joined_df.filter(F.isnull("to_beat") | (precedence > F.col("to_beat"))).drop(
        "to_beat"
    )


def to_identity_map_rows(latest_candidates: DataFrame, run_time: datetime) -> DataFrame:
    audit_columns = {
        "created_at": utc_timestamp_literal(run_time),
        "updated_at": utc_timestamp_literal(run_time),
    }
    return latest_candidates.withColumns(audit_columns).select(*IDENTITY_MAP.columns)


def merge_identities(
    latest_candidates: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    label: str | None = None,
) -> None:
    """Upsert one candidate per learner, preserving the email and creation time of existing learners.

    Candidates that were deduplicated after ``pack_digests`` are not shuffled again.
    """
    changes_df = get_rows_to_upsert(
        pack_digests(warehouse.read(IDENTITY_MAP)),
        to_identity_map_rows(pack_digests(latest_candidates), run_time),
        IDENTITY_MAP.key,
        on_match={"email_canonical": keep_stored, "created_at": keep_stored},
    )
    warehouse.upsert(IDENTITY_MAP, unpack_digests(changes_df), label)


def _precedence() -> list[Column | str]:
    return ["arrived_at", "source_file", -F.col("row_idx")]
