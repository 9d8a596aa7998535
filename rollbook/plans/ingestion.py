"""Jobs that ingest landed files into the Silver layer."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.bronze.drift import compare_headers, quarantine_schema_mismatches
from rollbook.bronze.exports import Exports
from rollbook.functions.text import lookup_value
from rollbook.functions.times import utc_timestamp_literal
from rollbook.gold.star import rebuild_learners
from rollbook.operators.digests import pack_digests
from rollbook.operators.frames import union_labelled
from rollbook.plans import RUN_TIME, open_job, seed_history
from rollbook.reports.operations import count_table_rows, count_rows_per_file
from rollbook.session import materialize
from rollbook.silver.activity import ACTIVITY_LOADER
from rollbook.silver.feedback import FEEDBACK_LOADER
from rollbook.silver.identity import (
    identity_claims,
    merge_identities,
    select_latest_candidates,
)
from rollbook.silver.load import LoadJob, load_exports, load_uploads
from rollbook.silver.loader import Loader
from rollbook.silver.outcomes import summarize_dry_run
from rollbook.silver.registrations import REGISTRATIONS_LOADER
from rollbook.silver.resent import replace_resent
from rollbook.silver.routing import resolve_loader_columns, routes
from rollbook.silver.run_log import pending
from rollbook.silver.scores import SCORES_LOADER
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import (
    CORE_TABLES,
    DIM_LEARNER,
    IDENTITY_MAP,
    REJECTS,
    RUN_LOG,
    SILVER_TABLES,
    Table,
)
from rollbook.sources.uploads import decode_csv, decode_workbooks, deduplicate_uploads
from rollbook.sources.warehouse import Warehouse

INTERRUPTED_LOAD_TIME = datetime(2026, 6, 15, tzinfo=timezone.utc)

_OUTCOME_COLUMNS = ("status", "row_count", "error_count", "message")


def create_tables(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Create the core tables, seed them with historical data, and return their row counts."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    warehouse.create(*CORE_TABLES)
    warehouse.take_over(_read_core_history(dataset))
    # Table creation reruns on every deployment, so it must be idempotent and preserve existing data.
    warehouse.create(*CORE_TABLES)

    counts = count_table_rows(
        {table.name: warehouse.read(table) for table in CORE_TABLES}
    )
    namespaces = {table.name: table.namespace for table in CORE_TABLES}
    return counts.select(
        "table_name",
        lookup_value(F.col("table_name"), namespaces).alias("table_namespace"),
        "row_count",
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded CSV files into rows of string cells, with one error row per unreadable file."""
    return decode_csv(deduplicate_uploads(Dataset(spark, data_dir).uploads)).drop(
        "arrived_at"
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first sheet of each uploaded workbook into the same schema as ``scan_csv``."""
    return decode_workbooks(deduplicate_uploads(Dataset(spark, data_dir).uploads)).drop(
        "arrived_at"
    )


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landed file to its loader and report whether it is already loaded."""
    dataset = Dataset(spark, data_dir)
    return routes(dataset.exports.files, dataset.run_log)


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve loader columns to each file's header positions and report whether its schema is accepted."""
    return resolve_loader_columns(Dataset(spark, data_dir).exports.files)


def schema_drift(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return each file's missing and extra columns, and record schema mismatches as rejects."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    dataset = dataset
    comparison = materialize(compare_headers(dataset.exports.files, dataset.manifest))
    quarantine_schema_mismatches(comparison, warehouse, run_time)
    return comparison


def ingest_registrations(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Load the pending registration forms, and return the new Silver rows."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    return _ingest(REGISTRATIONS_LOADER, dataset, warehouse, run_time, dry_run)


def ingest_scores(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Load the pending score sheets, and return the new Silver rows."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    return _ingest(SCORES_LOADER, dataset, warehouse, run_time, dry_run)


def ingest_activity(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Load the pending activity exports, and return the new Silver rows."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    return _ingest(ACTIVITY_LOADER, dataset, warehouse, run_time, dry_run)


def ingest_feedback(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Load the pending feedback forms, and return the new Silver rows."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    return _ingest(FEEDBACK_LOADER, dataset, warehouse, run_time, dry_run)


def ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
    dry_run: bool = False,
) -> DataFrame:
    """Load all pending uploads from their raw bytes, and return the new run log rows."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    if dry_run:
        result = load_uploads(
            pending(dataset.uploads, dataset.history(RUN_LOG)),
            warehouse,
            run_time,
            dry_run=True,
        )
    else:
        result = load_uploads(
            dataset.uploads,
            seed_history(warehouse, dataset, RUN_LOG, IDENTITY_MAP),
            run_time,
        )
    return result.files.select("source_file", "loader", *_OUTCOME_COLUMNS)


def upsert_identity_map(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert emails and names from pending forms into the identity map, and return the full table."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    seed_history(warehouse, dataset, IDENTITY_MAP)
    merge_identities(
        select_latest_candidates(
            pack_digests(identity_claims(get_pending_exports(dataset)))
        ),
        warehouse,
        run_time,
    )
    return warehouse.read(IDENTITY_MAP)


def quarantine_rows(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write and return the rejected records from pending files, including their raw content."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    job = LoadJob(get_pending_exports(dataset), warehouse, run_time)
    rejects = union_labelled(
        {loader.name: df for loader, df in job.store_rejects().items()}, "loader"
    )
    return rejects.select(
        "source_file", "loader", "row_idx", "reject_reason", "raw_row"
    )


def log_file_runs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the run log rows for a load of all pending files.

    The rows are appended to a scratch copy of the run log because the data itself is not written.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = seed_history(Warehouse.in_scratch(spark), dataset, RUN_LOG)
    job = LoadJob(get_pending_exports(dataset), warehouse, run_time)
    return job.store_log(job.outcomes()).select(
        "source_file", "loader", "run_id", *_OUTCOME_COLUMNS
    )


def dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of all pending files by loader and status. Nothing is written."""
    exports = get_pending_exports(Dataset(spark, data_dir), dry_run=True)
    return summarize_dry_run(
        LoadJob(exports, Warehouse.in_scratch(spark), RUN_TIME).run(dry_run=True).files
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    interrupted_at: datetime = INTERRUPTED_LOAD_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate failure recovery in a scratch warehouse and return the final Silver row counts per file.

    A load of the files that arrived before ``interrupted_at`` stops after its Silver writes. Two
    regular loads of all files then run, relying only on persisted state.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = seed_history(
        Warehouse.in_scratch(spark), dataset, *SILVER_TABLES, RUN_LOG
    )
    arrived_files = dataset.exports.files.filter(
        F.col("arrived_at") < utc_timestamp_literal(interrupted_at)
    )
    interrupted_exports = dataset.exports.narrowed(
        pending(arrived_files, dataset.run_log)
    )

    LoadJob(interrupted_exports, warehouse, interrupted_at).store_silver()
    load_exports(dataset.exports, warehouse, run_time)
    load_exports(dataset.exports, warehouse, run_time)

    return count_rows_per_file(
        {table.name: warehouse.read(table) for table in SILVER_TABLES}
    )


def replace_resent_files(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Reload files resent since their last load, replacing their existing rows and rejects."""
    dataset, warehouse = open_job(spark, data_dir, output_root)
    warehouse.take_over(_read_core_history(dataset))
    replacement_summary = replace_resent(dataset.exports, warehouse, run_time)
    if warehouse.labels(DIM_LEARNER):
        rebuild_learners(warehouse)
    return replacement_summary


def get_pending_exports(dataset: Dataset, dry_run: bool = False) -> Exports:
    """Return the exports that are not marked as loaded in the dataset's run log."""
    return dataset.exports.narrowed(
        pending(dataset.exports.files, dataset.run_log), dry_run=dry_run
    )


def _read_core_history(dataset: Dataset) -> dict[Table, DataFrame]:
    rejects = {
        table: dataset.rejects.filter(F.col("loader") == loader)
        for loader, table in REJECTS.items()
    }
    return {
        table: dataset.history(table)
        for table in (IDENTITY_MAP, *SILVER_TABLES, RUN_LOG)
    } | rejects


def _ingest(
    loader: Loader,
    dataset: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    dry_run: bool,
) -> DataFrame:
    if dry_run:
        pending_exports = dataset.exports.with_files(
            pending(dataset.exports.files, dataset.history(RUN_LOG))
        )
        result = load_exports(
            pending_exports, warehouse, run_time, loaders=[loader], dry_run=True
        )
    else:
        history_tables = (
            [RUN_LOG, IDENTITY_MAP] if loader is REGISTRATIONS_LOADER else [RUN_LOG]
        )
        result = load_exports(
            dataset.exports,
            seed_history(warehouse, dataset, *history_tables),
            run_time,
            loaders=[loader],
        )
    silver_df = result.rows[loader]
    data_columns = silver_df.drop(
        "source_file", "row_idx", "ingestion_time", "schema_version"
    ).columns
    return silver_df.select("source_file", "row_idx", *data_columns)
