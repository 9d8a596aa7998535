"""Load status and row counts for each file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.bronze.layouts import with_clean_header
from rollbook.operators.frames import union_labelled
from rollbook.silver.loader import Loader
from rollbook.silver.routing import map_matching_loaders
from rollbook.silver.run_log import FAILED, PARTIAL, SKIPPED, SUCCESS


def compute_file_outcomes(
    exports: Exports, loader_dfs: Mapping[Loader, DataFrame]
) -> DataFrame:
    """Return one outcome per file and matching loader, given each loader's transformed rows.

    Files and rows are unioned and aggregated together to avoid a second join on the rows.
    """
    rejections = map_matching_loaders(
        list(loader_dfs),
        lambda loader: _file_rejection_columns(loader, exports.failure()),
    )
    dfs_by_name = {loader.name: df for loader, df in loader_dfs.items()}
    dfs_by_kind = {
        "file": with_clean_header(exports.files).select(
            "source_file", F.inline(rejections)
        ),
        "screened_row": union_labelled(
            dfs_by_name, "loader", ["source_file", "row_idx", "reject_reason"]
        ),
    }
    # A file marked FAILED because of its header has no transformed rows; all its raw rows count as errors.
    if strict_loaders := [
        loader for loader in loader_dfs if loader.refusal_status == FAILED
    ]:
        dfs_by_name = {
            loader.name: exports.rows.filter(loader.receives())
            for loader in strict_loaders
        }
        dfs_by_kind["any_row"] = union_labelled(dfs_by_name, "loader", ["source_file"])

    valid_row_idx = F.when(F.isnull("reject_reason"), F.col("row_idx"))
    rejected_count = F.count("reject_reason")
    total_count = F.count_if(F.col("kind") == "any_row")
    return (
        union_labelled(dfs_by_kind, "kind")
        .groupBy("source_file", "loader")
        .agg(
            F.coalesce(
                F.max("refusal"), F.when(rejected_count > 0, PARTIAL).otherwise(SUCCESS)
            ).alias("status"),
            F.count(valid_row_idx).alias("row_count"),
            F.when(F.bool_or("fails_rows"), total_count)
            .otherwise(rejected_count)
            .alias("error_count"),
            F.max("message").alias("message"),
            F.min(valid_row_idx).alias("first_row_idx"),
            F.bool_or(F.col("kind") == "file").alias("is_in_load"),
        )
        .filter("is_in_load")
        .drop("is_in_load")
    )


def summarize_dry_run(outcomes_df: DataFrame) -> DataFrame:
    """Summarize a dry run by loader and status, including the first row that would be inserted."""
    first_row = F.struct(F.col("source_file").alias("first_file"), "first_row_idx")
    return (
        outcomes_df.groupBy("loader", "status")
        .agg(
            F.count("*").alias("files"),
            F.sum("row_count").alias("rows_to_insert"),
            F.sum("error_count").alias("errors"),
            F.min(F.when(F.col("row_count") > 0, first_row)).alias("first_row"),
        )
        .select("loader", "status", "files", "rows_to_insert", "errors", "first_row.*")
    )


def _file_rejection_columns(loader: Loader, failure_reason: Column) -> list[Column]:
    """Build the file-level rejection columns. Status and message are null if the loader accepts the file."""
    path_mismatch = ~loader.layout.has_path()
    is_unreadable = F.isnull("header")
    header_mismatch = ~is_unreadable & ~loader.layout.accepts_header()
    status = (
        F.when(path_mismatch, SKIPPED)
        .when(is_unreadable, FAILED)
        .when(header_mismatch, loader.refusal_status)
    )
    message = (
        F.when(path_mismatch, loader.hand_over_message)
        .when(is_unreadable, failure_reason)
        .when(header_mismatch, loader.refusal_message)
    )
    fails_all_rows = header_mismatch & F.lit(loader.refusal_status == FAILED)
    return [
        status.alias("refusal"),
        message.alias("message"),
        fails_all_rows.alias("fails_rows"),
    ]
