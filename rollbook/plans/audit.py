"""Audit jobs for data loads and PII handling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans import RUN_TIME
from rollbook.reports import operations, privacy
from rollbook.silver.run_log import FAILED
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import REJECTS, SILVER_TABLES

# Maps each table to its record timestamp column and its most descriptive column.
_TIME_AND_DETAIL_COLUMNS = {
    "run_log": ("logged_at", "status"),
    "rejects": ("ingestion_time", "reject_reason"),
    "registrations": ("ingestion_time", "registration_id"),
    "scores_raw": ("ingestion_time", "learner_identifier"),
    "ka_activity": ("ingestion_time", "learner_identifier"),
    "feedback": ("ingestion_time", "feedback_id"),
}


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every table, sorted by table name."""
    dataset = Dataset(spark, data_dir)
    tables = {
        **_read_loaded_tables(dataset),
        "secure_id_map": dataset.identity_map,
        "run_log": dataset.run_log,
    }
    for loader, table in REJECTS.items():
        tables[table.name] = dataset.rejects.filter(F.col("loader") == loader)
    return operations.count_table_rows(tables).toDF("tbl", "cnt").orderBy("tbl")


def rows_per_file(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Count rows per source file in each loaded table, sorted by descending count."""
    counts_df = operations.count_rows_per_file(
        _read_loaded_tables(Dataset(spark, data_dir)), pattern
    )
    return counts_df.orderBy(F.desc("row_count"), "source_file")


def reconcile_rows_per_file(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Reconcile each source file's stored row and reject counts against the run log."""
    dataset = Dataset(spark, data_dir)
    tables = _read_loaded_tables(dataset).values()
    return operations.reconcile_row_counts(
        tables, dataset.rejects, dataset.run_log, pattern
    )


def reject_breakdown(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Count rejects by loader, source file and reason."""
    return operations.count_rejects(Dataset(spark, data_dir).rejects, pattern)


def last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each source file, which also indicates its freshness."""
    return operations.get_latest_runs(Dataset(spark, data_dir).run_log)


def recent_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest rows from the run log, the rejects and each Silver table."""
    dataset = Dataset(spark, data_dir)
    tables = {
        **_read_silver_tables(dataset),
        "run_log": dataset.run_log,
        "rejects": dataset.rejects,
    }
    projected_tables = {
        name: tables[name].selectExpr(
            f"{time_col} AS recorded_at", "source_file", f"{detail_col} AS detail"
        )
        for name, (time_col, detail_col) in _TIME_AND_DETAIL_COLUMNS.items()
    }
    return operations.get_latest_rows(projected_tables, count)


def failed_runs(
    spark: SparkSession,
    data_dir: str,
    status: str | None = FAILED,
    pattern: str | None = None,
) -> DataFrame:
    """Return failed runs, latest first, with their cause and the time of the file's next successful load."""
    return operations.get_runs_with_recovery(
        Dataset(spark, data_dir).run_log, status, pattern
    )


def load_health(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Summarize freshness, latest status and error counts for each landing area."""
    return operations.summarize_area_health(Dataset(spark, data_dir).run_log, now)


def identity_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find learner ids with a hash mismatch, a shared email, or no identity map entry or registration."""
    dataset = Dataset(spark, data_dir)
    return privacy.find_identity_issues(dataset.identity_map, dataset.registrations)


def personal_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows containing PII for each free-text column outside the identity map."""
    dataset = Dataset(spark, data_dir)
    tables = {**_read_silver_tables(dataset), "rejects": dataset.rejects}
    return privacy.count_pii_rows(tables, dataset.identity_map)


def _read_silver_tables(dataset: Dataset) -> dict[str, DataFrame]:
    return {table.name: dataset.read(table) for table in SILVER_TABLES}


def _read_loaded_tables(dataset: Dataset) -> dict[str, DataFrame]:
    return {
        **_read_silver_tables(dataset),
        "marketing_metrics": dataset.marketing_metrics,
    }
