"""Reload corrected files that are re-sent to a previously loaded path."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.operators.frames import union_labelled
from rollbook.operators.joins import lookup_join
from rollbook.silver.load import LoadJob
from rollbook.silver.loader import Loader
from rollbook.silver.routing import LOADERS
from rollbook.silver.run_log import was_loaded
from rollbook.sources.tables import RUN_LOG
from rollbook.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("rows_before", "rows_after", "rejects_before", "rejects_after")


def find_resent_files(files_df: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return previously loaded files that have arrived again since their latest load."""
    latest_loads_df = (
        run_log.filter(was_loaded())
        .groupBy("source_file")
        .agg(F.max("logged_at").alias("loaded_at"))
    )
    return (
        files_df.join(latest_loads_df, "source_file")
        .filter("arrived_at > loaded_at")
        .drop("loaded_at")
    )


def replace_resent(
    exports: Exports,
    warehouse: Warehouse,
    run_time: datetime,
    loaders: Sequence[Loader] = LOADERS,
) -> DataFrame:
    """Reload re-sent files, overwriting the rows and rejects stored for their paths.

    If a re-sent file cannot be loaded, its existing rows are left unchanged. Return, per file and loader, the
    status, the row and reject counts before and after, and the number of learners added and removed.
    """

    def read_snapshot(stage: str) -> dict[str, DataFrame]:
        rows = {
            loader.name: warehouse.read(loader.table).select(
                "source_file", _learner_key(loader)
            )
            for loader in loaders
        }
        rejects = {
            loader.name: warehouse.read(loader.rejects_table).select("source_file")
            for loader in loaders
        }
        return {
            f"rows_{stage}": union_labelled(rows, "loader"),
            f"rejects_{stage}": union_labelled(rejects, "loader"),
        }

    before_dfs = read_snapshot("before")
    join_keys = ["source_file", "loader"]
    resent_exports = exports.narrowed(
        find_resent_files(exports.files, warehouse.read(RUN_LOG))
    )
    log_df = (
        LoadJob(resent_exports, warehouse, run_time, loaders)
        .run_as_replacement()
        .select(*join_keys, "status")
    )

    exists_before = F.col("rows_before") > 0
    exists_after = F.col("rows_after") > 0
    counts_df = (
        lookup_join(
            union_labelled(before_dfs | read_snapshot("after"), "figure"),
            log_df.select(*join_keys),
            join_keys,
        )
        .groupBy(*join_keys, "learner")
        .agg(
            *(
                F.count_if(F.col("figure") == name).alias(name)
                for name in _COUNT_COLUMNS
            )
        )
        .groupBy(*join_keys)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.count(F.when(exists_after & ~exists_before, F.col("learner"))).alias(
                "learners_added"
            ),
            F.count(F.when(exists_before & ~exists_after, F.col("learner"))).alias(
                "learners_removed"
            ),
        )
    )
    return log_df.join(counts_df, join_keys, "left").fillna(0)


def _learner_key(loader: Loader) -> Column:
    return F.col(
        "learner_id" if "learner_id" in loader.table.columns else "learner_identifier"
    ).alias("learner")
