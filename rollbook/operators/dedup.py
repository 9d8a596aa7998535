"""Deduplication operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import ROWS_PER_TASK, join_null_safe


def deduplicate_by_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Ties are broken by the greatest values in the remaining columns, so the result is deterministic.
    Using an aggregation reduces hot keys before the shuffle and also supports streaming input.
    """
    order_cols = [
        col if isinstance(col, str) else col.alias(f"_order{idx}")
        for idx, col in enumerate(order_by)
    ]
    value_cols = [name for name in df.columns if name not in keys]
    order_col_names = {col for col in order_by if isinstance(col, str)}
    candidate = F.struct(
        *order_cols, *(name for name in value_cols if name not in order_col_names)
    )
    count_cols = [count_as] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(
            F.max(candidate).alias("_winner"),
            *(F.count("*").alias(name) for name in count_cols),
        )
        .select(*keys, *(f"_winner.{name}" for name in value_cols), *count_cols)
    )


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    block_size: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a boolean column that flags the row with the lowest ``position_col`` for each key.

    Positions must be unique within a key. The rows are shuffled once. A key with more than ``block_size`` rows
    is partitioned into blocks by position range, and its minimum position is broadcast to them.
    """
    min_position = F.col("_lowest")
    key_stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min(position_col).alias("_lowest")
    )
    hot_keys_df = F.broadcast(
        key_stats_df.filter(F.col("_rows") > block_size).drop("_rows")
    )
    block_id = F.when(
        min_position.isNotNull(), F.floor(F.col(position_col) / block_size)
    )
    is_first_in_block = (
        F.row_number().over(Window.partitionBy(*keys, block_id).orderBy(position_col))
        == 1
    )
    is_first = is_first_in_block & (
        min_position.isNull() | min_position.eqNullSafe(F.col(position_col))
    )
    return (
        join_null_safe(df, hot_keys_df, keys, "left")
        .withColumn(output_col, is_first)
        .drop("_lowest")
    )


def deduplicate_loads(
    df: DataFrame, load_time_col: str = "ingestion_time"
) -> DataFrame:
    """Deduplicate rows on all columns except the load time, keeping the earliest load time."""
    data_cols = [name for name in df.columns if name != load_time_col]
    return (
        df.groupBy(*data_cols)
        .agg(F.min(load_time_col).alias(load_time_col))
        .select(*df.columns)
    )
