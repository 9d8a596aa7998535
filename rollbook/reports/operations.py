"""Operational reports on file arrival, load status and row count reconciliation.

``pattern`` arguments are SQL ``LIKE`` patterns matched against the source file path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.bronze.exports import PARSE_ERROR
from rollbook.functions.numbers import total
from rollbook.functions.paths import landing_area
from rollbook.functions.text import filled
from rollbook.functions.times import utc_timestamp_literal, utc_date
from rollbook.operators.dedup import deduplicate_by_max
from rollbook.operators.frames import create_literal_df, union_all, union_labelled
from rollbook.operators.ranking import with_running_min
from rollbook.silver.run_log import FAILED, was_loaded

_HOUR_MICROSECONDS = 3_600_000_000


def matching(df: DataFrame, pattern: str | None) -> DataFrame:
    return df if pattern is None else df.filter(F.col("source_file").like(pattern))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled(counts, "table_name")


def count_table_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's ``before`` row count and the number of rows found in only one snapshot."""
    digest = F.expr("unhex(sha2(to_json(struct(*)), 256)) AS digest")
    digests_df = union_all(
        union_labelled(snapshot, "table_name", [digest, F.lit(sign).alias("sign")])
        for sign, snapshot in ((1, before), (-1, after))
    )
    # Add a placeholder row per table so that empty tables appear in the result.
    table_names_df = create_literal_df(
        digests_df.sparkSession, zip(before), "table_name STRING"
    )
    return (
        union_all([digests_df, table_names_df])
        .groupBy("table_name", "digest")
        .agg(
            F.count_if(F.col("sign") > 0).alias("rows"),
            F.abs(F.sum("sign")).alias("surplus"),
        )
        .groupBy("table_name")
        .agg(
            total("rows").alias("rows_before"), total("surplus").alias("differing_rows")
        )
    )


def count_rows_per_file(
    tables: Mapping[str, DataFrame], pattern: str | None = None
) -> DataFrame:
    """Count rows per table and source file."""
    return (
        matching(union_labelled(tables, "table_name", ["source_file"]), pattern)
        .groupBy("table_name", "source_file")
        .agg(F.count("*").alias("row_count"))
    )


def reconcile_row_counts(
    tables: Iterable[DataFrame],
    rejects: DataFrame,
    run_log: DataFrame,
    pattern: str | None = None,
) -> DataFrame:
    """Compare each file's stored row and reject counts with the run log and assign a verdict."""
    one = F.lit(1)
    is_row_reject = F.col("reject_reason") != PARSE_ERROR
    counts_df = union_all(
        [
            *(df.select("source_file", one.alias("stored_rows")) for df in tables),
            rejects.select(
                "source_file", F.when(is_row_reject, one).alias("stored_rejects")
            ),
            run_log.distinct().select(
                "source_file",
                F.when(was_loaded(), one).alias("loads"),
                F.when(was_loaded(), F.col("row_count")).alias("logged_rows"),
                F.when(was_loaded(), F.col("error_count")).alias("logged_errors"),
            ),
        ]
    )
    count_columns = (
        "stored_rows",
        "stored_rejects",
        "loads",
        "logged_rows",
        "logged_errors",
    )
    stored_rows, stored_rejects, loads, logged_rows, logged_errors = map(
        F.col, count_columns
    )
    verdict = (
        F.when((loads == 0) & (stored_rows + stored_rejects > 0), "unlogged")
        .when(loads == 0, "not_loaded")
        .when(
            (stored_rows != logged_rows) | (stored_rejects != logged_errors), "mismatch"
        )
        .when(loads > 1, "reloaded")
        .otherwise("ok")
    )
    return (
        matching(counts_df, pattern)
        .filter(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(*(total(name).alias(name) for name in count_columns))
        .withColumn("verdict", verdict)
    )


def count_rejects(rejects: DataFrame, pattern: str | None = None) -> DataFrame:
    """Count rejects per loader, file and reason, ordered by file and then by descending count."""
    return (
        matching(rejects, pattern)
        .groupBy("loader", "source_file", "reject_reason")
        .agg(F.count("*").alias("n"), F.max("ingestion_time").alias("last_rejected_at"))
        .orderBy(F.asc_nulls_first("source_file"), F.desc("n"))
    )


def get_latest_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest run log entry for each file."""
    outcome_columns = ["row_count", "error_count", "message"]
    runs_df = run_log.select(
        "source_file", "run_id", "status", *outcome_columns, "logged_at"
    )
    return deduplicate_by_max(
        runs_df, ["source_file"], ["logged_at", "status", "run_id", *outcome_columns]
    )


def get_latest_rows(tables: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of each table, ranked newest first.

    Each DataFrame must have ``recorded_at``, ``source_file`` and ``detail`` columns.
    """
    order_by = [
        F.desc("recorded_at"),
        F.asc_nulls_last("source_file"),
        F.asc_nulls_last("detail"),
    ]
    latest_by_table = {
        name: df.orderBy(*order_by).limit(limit) for name, df in tables.items()
    }
    row_number = F.row_number().over(
        Window.partitionBy("table_name").orderBy(*order_by)
    )
    return union_labelled(latest_by_table, "table_name").select(
        "table_name", row_number.alias("place"), "recorded_at", "source_file", "detail"
    )


def get_runs_with_recovery(
    run_log: DataFrame, status: str | None = FAILED, pattern: str | None = None
) -> DataFrame:
    """Return distinct runs, newest first, each with the time its file was next loaded.

    Runs are filtered by ``status`` unless it is ``None``.
    """
    log_df = matching(run_log, pattern)
    filtered_df = log_df if status is None else log_df.filter(F.col("status") == status)
    runs_df = filtered_df.distinct().withColumn("is_load", F.lit(False))
    loads_df = log_df.filter(was_loaded()).select(
        "source_file", "logged_at", F.lit(True).alias("is_load")
    )
    # In descending time order, the running minimum of load times is the next load. A load with the
    # same timestamp as the run is not a recovery, so it sorts after the run.
    timeline_df = with_running_min(
        runs_df.unionByName(loads_df, allowMissingColumns=True),
        ["source_file"],
        [F.desc("logged_at"), "is_load"],
        F.when(F.col("is_load"), F.col("logged_at")),
        "recovered_at",
    )
    cause = filled(F.substring_index("message", ":", 1))
    return (
        timeline_df.filter(~F.col("is_load"))
        .select(
            "run_id",
            "source_file",
            "message",
            "logged_at",
            cause.alias("cause"),
            "recovered_at",
        )
        .orderBy(F.desc("logged_at"))
    )


def summarize_area_health(run_log: DataFrame, now: datetime) -> DataFrame:
    """Summarize freshness, latest status and error counts for each landing area."""
    file_stats_df = (
        run_log.distinct()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("runs"),
            _count_failed_runs().alias("failed_runs"),
            F.sum("error_count").alias("error_rows"),
            F.max(F.struct("logged_at", "status")).alias("last_run"),
            F.max(F.when(was_loaded(), F.col("logged_at"))).alias("last_loaded_at"),
        )
    )
    is_unrecovered = (F.col("failed_runs") > 0) & F.col("last_loaded_at").isNull()
    staleness_micros = F.unix_micros(utc_timestamp_literal(now)) - F.unix_micros(
        "last_loaded_at"
    )
    return (
        file_stats_df.groupBy(landing_area("source_file").alias("area"))
        .agg(
            total("runs").alias("runs"),
            F.count("*").alias("files"),
            total("failed_runs").alias("failed_runs"),
            total("error_rows").alias("error_rows"),
            F.count_if(is_unrecovered).alias("unrecovered_files"),
            F.max("last_run")["logged_at"].alias("last_run_at"),
            F.max("last_run")["status"].alias("last_status"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .withColumn("hours_stale", staleness_micros / _HOUR_MICROSECONDS)
    )


def compute_daily_counts(runs: DataFrame) -> DataFrame:
    """Count runs, failures, and loaded and rejected rows per landing area and UTC day."""
    group_keys = (
        landing_area("source_file").alias("area"),
        utc_date("logged_at").alias("log_date"),
    )
    return runs.groupBy(*group_keys).agg(
        F.count("*").alias("runs"),
        _count_failed_runs().alias("failed_runs"),
        total(F.when(was_loaded(), F.col("row_count"))).alias("loaded_rows"),
        total(F.when(was_loaded(), F.col("error_count"))).alias("rejected_rows"),
    )


def _count_failed_runs() -> Column:
    return F.count_if(F.col("status") == FAILED)
