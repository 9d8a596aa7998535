"""Reconciliation of a stored warehouse against its run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.marketing.load import FEEDS, METRICS
from rollbook.operators.frames import union_all
from rollbook.reports.operations import reconcile_row_counts
from rollbook.sources.tables import REJECTS, RUN_LOG, SILVER_TABLES
from rollbook.sources.warehouse import Warehouse

RESTATED = "restated"


def reconcile_warehouse(warehouse: Warehouse, pattern: str | None = None) -> DataFrame:
    """Reconcile each file's run log entries with the loaders' target tables.

    A marketing report that later reports can overwrite is ``restated`` if fewer rows are stored than logged.
    """
    log_df = warehouse.read(RUN_LOG)
    target_dfs = [
        warehouse.read(table)
        for table in (*SILVER_TABLES, *(feed.table for feed in FEEDS))
    ]
    # Exclude metrics that have a loader, as they duplicate rows in the feed tables.
    target_dfs.append(warehouse.read(METRICS).filter(F.col("loader").isNull()))
    reconciled_df = reconcile_row_counts(
        target_dfs, union_all(map(warehouse.read, REJECTS.values())), log_df, pattern
    )

    restatable = [
        feed.table.name for feed in FEEDS if feed.report_kind or feed.table.key
    ]
    replaceable_df = log_df.filter(F.col("loader").isin(restatable)).select(
        "source_file", F.lit(True).alias("replaceable")
    )
    is_restated = F.col("replaceable") & (F.col("stored_rows") < F.col("logged_rows"))
    return (
        reconciled_df.join(replaceable_df.distinct(), "source_file", "left")
        .withColumn(
            "verdict", F.when(is_restated, RESTATED).otherwise(F.col("verdict"))
        )
        .drop("replaceable")
    )
