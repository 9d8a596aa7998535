"""The run log, which tracks loaded files with one row per run, loader and file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.times import as_utc, utc_timestamp_literal
from rollbook.operators.sizes import fits_broadcast

SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


def was_loaded() -> Column:
    """Return whether a log row records a successful or partial load."""
    return F.col("status").isin(SUCCESS, PARTIAL)


def get_loaded_paths(run_log: DataFrame) -> DataFrame:
    return run_log.filter(was_loaded()).select("source_file").distinct()


def pending(files: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return files not yet loaded. For corrected files at a loaded path, see ``resent.find_resent_files``."""
    loaded_df = get_loaded_paths(run_log)
    # Paths make up most of the log's bytes, but Spark underestimates their size and would broadcast too much data.
    return files.join(
        loaded_df if fits_broadcast(run_log) else loaded_df.hint("merge"),
        "source_file",
        "left_anti",
    )


def log_rows(outcomes_df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run ID and timestamp to each file outcome."""
    run_id = F.concat("source_file", F.lit(f"_{as_utc(run_time):%Y%m%d%H%M%S}"))
    return outcomes_df.withColumns(
        {"run_id": run_id, "logged_at": utc_timestamp_literal(run_time)}
    )
