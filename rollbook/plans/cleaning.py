"""Jobs that profile and validate form exports, and clean the data loaded from them."""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.escapes import count_repairs, repair_escapes
from rollbook.plans import RUN_TIME, open_job, seed_history
from rollbook.silver import duplicates, feedback, recovery, registrations, strict_checks
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import (
    IDENTITY_MAP,
    LINEAGE_COLUMNS,
    REGISTRATIONS,
    SILVER_TABLES,
)


def registration_file_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programme, cohort and size of each registration export."""
    return registrations.derive_file_metadata(Dataset(spark, data_dir).exports)


def normalize_form_times(
    spark: SparkSession, data_dir: str, source_zone: str = "UTC"
) -> DataFrame:
    """Parse each submission's three time fields into timestamps."""
    return registrations.parse_form_times(Dataset(spark, data_dir).exports, source_zone)


def normalize_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's raw GPA and its value normalized to the 4-point scale."""
    return registrations.parse_form_gpas(Dataset(spark, data_dir).exports)


def classify_where_heard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral source answer with its category and count."""
    return registrations.count_referral_answers(Dataset(spark, data_dir).exports)


def encode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating scale answer from the feedback forms with its numeric code."""
    return feedback.encode_scale_answers(Dataset(spark, data_dir).exports)


def collapse_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse feedback files with one row per sentiment attribute to one row per submission."""
    return feedback.collapse_submissions(Dataset(spark, data_dir).exports)


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace spreadsheet escape sequences in each feedback text and count the replacements."""
    text = F.col("feedback_text")
    return Dataset(spark, data_dir).feedback.select(
        "source_file",
        "feedback_id",
        repair_escapes(text).alias("repaired_text"),
        count_repairs(text).alias("replacements"),
    )


def strict_score_checks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Split score rows into valid and quarantined rows, and return each failed check."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    checked_df = strict_checks.check_scores(dataset.exports)
    return strict_checks.store_checked(
        checked_df, strict_checks.CHECKED_SCORES, warehouse, run_time
    )


def strict_registration_checks(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Split registration submissions into valid and quarantined rows, and return each failed check."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    checked_df = strict_checks.check_registrations(dataset.exports)
    return strict_checks.store_checked(
        checked_df, strict_checks.CHECKED_REGISTRATIONS, warehouse, run_time
    )


def replay_rejects(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Retry registrations quarantined for email errors, and return each outcome."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    retried_df = _retry_registration_rejects(dataset)
    return recovery.store_retried(retried_df, warehouse)


def load_recovered_registrations(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load rows recovered by ``replay_rejects`` into Silver and the identity map, and return the new rows."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    seed_history(warehouse, dataset, REGISTRATIONS, IDENTITY_MAP)
    recovery.store_retried(_retry_registration_rejects(dataset), warehouse)
    return recovery.load_recovered(warehouse, run_time).drop(*LINEAGE_COLUMNS)


def dedup_registrations(
    spark: SparkSession,
    data_dir: str,
    policy: Literal["flag", "first", "latest"] = "flag",
) -> DataFrame:
    """Order each learner's submissions, then flag the first and latest or keep one, according to ``policy``."""
    return duplicates.submissions(Dataset(spark, data_dir).registrations, policy)


def dedup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score row for each identifier, cohort label and field."""
    return duplicates.get_latest_scores(Dataset(spark, data_dir).scores)


def remove_repeated_loads(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite the four stored Silver tables, and return the counts per source file."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    seed_history(warehouse, dataset, *SILVER_TABLES)
    silver_dfs = {table: warehouse.read(table) for table in SILVER_TABLES}
    return duplicates.rewrite_deduplicated(silver_dfs, warehouse)


def _retry_registration_rejects(dataset: Dataset) -> DataFrame:
    is_registration = F.col("loader") == registrations.REGISTRATIONS_LOADER.name
    return recovery.retry_rejects(dataset.rejects.filter(is_registration))
