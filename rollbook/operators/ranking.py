"""Skew-aware ordered window functions for groups that are too large for one task.

A standard window sorts each group in a single task, and is still used for non-skewed groups. Hot groups
are range-partitioned evenly by sort order, the window is evaluated within each partition, and groups that
span partitions are corrected with aggregates from their other partitions. Only a partition's first and last
group can cross a boundary, so there are at most two corrections per partition, which is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.operators.joins import join_null_safe
from rollbook.operators.sizes import (
    get_broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    materialize_for_size_stats,
    get_shuffle_partitions,
)
from rollbook.session import materialize

_PARTITION_ID = "_slice"
_SAMPLE_PER_TASK = 1000


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given sort order."""
    partitioned_df = _range_partition(df, [], order_by)
    # Safe to collect: one count per range partition, bounded by the number of shuffle partitions.
    row_counts = dict(partitioned_df.groupBy(_PARTITION_ID).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = F.expr(f"bigint(array({', '.join(map(str, offsets))})[{_PARTITION_ID}])")
    return _repartition_by_id(partitioned_df).select(
        *df.columns,
        (offset + F.row_number().over(_partition_window([], order_by))).alias(
            output_col
        ),
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    group_size_col: str,
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group in the given sort order, along with the group size.

    ``sized_like`` is a stored table whose group sizes are upper bounds for those of ``df``.
    Passing it avoids materializing ``df``.
    """

    def build_window_exprs(
        window: WindowSpec, rows_before: Column, rows_after: Column
    ) -> list[Column]:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = rows_before + F.row_number().over(window)
        group_size = rows_before + F.count("*").over(full_window) + rows_after
        return [
            row_number.cast("long").alias(output_col),
            group_size.alias(group_size_col),
        ]

    def apply_partitioned(partitioned_df: DataFrame) -> DataFrame:
        with_counts_df = _with_cross_partition_aggregates(
            _repartition_by_id(partitioned_df),
            partitioned_df,
            group_cols,
            F.sum,
            F.lit(1),
            "_rows",
        )
        other_partition_counts = F.zeroifnull("_rows.before"), F.zeroifnull(
            "_rows.after"
        )
        return with_counts_df.select(
            *df.columns,
            *build_window_exprs(
                _partition_window(group_cols, order_by), *other_partition_counts
            ),
        )

    standard_exprs = build_window_exprs(
        Window.partitionBy(*group_cols).orderBy(*order_by), F.lit(0), F.lit(0)
    )
    return _apply_skew_aware_window(
        df, group_cols, order_by, standard_exprs, apply_partitioned, sized_like
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``. Ties share a rank and nulls come last.

    See ``with_row_number`` for ``sized_like``.
    """
    order_by = [F.col(value_col).desc_nulls_last()]

    def apply_partitioned(partitioned_df: DataFrame) -> DataFrame:
        with_counts_df = _with_cross_partition_aggregates(
            _repartition_by_id(partitioned_df),
            partitioned_df,
            group_cols,
            F.sum,
            F.lit(1),
            "_rows",
        )
        with_counts_df = _with_cross_partition_aggregates(
            with_counts_df,
            partitioned_df,
            [*group_cols, value_col],
            F.sum,
            F.lit(1),
            "_ties",
        )
        rank_offset = F.zeroifnull("_rows.before") - F.zeroifnull("_ties.before")
        rank = rank_offset + F.rank().over(_partition_window(group_cols, order_by))
        return with_counts_df.select(*df.columns, rank.alias(output_col))

    standard_expr = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return _apply_skew_aware_window(
        df,
        group_cols,
        order_by,
        [standard_expr.cast("long").alias(output_col)],
        apply_partitioned,
        sized_like,
    )


def with_running_min(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running minimum of ``value`` within each group, including the current row."""

    def build_running_min(window: WindowSpec) -> Column:
        return F.min(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def apply_partitioned(partitioned_df: DataFrame) -> DataFrame:
        return _with_cross_partition_aggregates(
            _repartition_by_id(partitioned_df),
            partitioned_df,
            group_cols,
            F.min,
            value,
            "_least",
        ).select(
            *df.columns,
            F.least(
                "_least.before",
                build_running_min(_partition_window(group_cols, order_by)),
            ).alias(output_col),
        )

    standard_expr = build_running_min(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    return _apply_skew_aware_window(
        df, group_cols, order_by, [standard_expr.alias(output_col)], apply_partitioned
    )


def _apply_skew_aware_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    standard_exprs: Sequence[Column],
    apply_partitioned: Callable[[DataFrame], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    if sized_like is None:
        sized_like = df = materialize_for_size_stats(df)
    if fits_broadcast(sized_like) or not (
        hot_hashes := _find_hot_groups(sized_like, group_cols)
    ):
        return df.select("*", *standard_exprs)
    is_hot = F.xxhash64(*group_cols).isin(hot_hashes)
    return (
        df.filter(~is_hot)
        .select("*", *standard_exprs)
        .union(
            apply_partitioned(_range_partition(df.filter(is_hot), group_cols, order_by))
        )
    )


def _find_hot_groups(stored_df: DataFrame, group_cols: Sequence[str]) -> list[int]:
    """Return the hashes of groups that exceed half of one task's share of a sample.

    The number of hot groups is less than twice the task count. A group small enough to broadcast is never hot,
    regardless of the task count. Sampling affects only a group's execution strategy, never the window results.
    """
    num_tasks = get_shuffle_partitions(stored_df)
    total_rows = max(stored_df.count(), 1)
    sample_size = min(total_rows, _SAMPLE_PER_TASK * num_tasks)
    counts_df = (
        stored_df.sample(sample_size / total_rows, seed=0)
        .groupBy(F.xxhash64(*group_cols))
        .count()
    )
    hot_fraction = max(
        1 / (2 * num_tasks),
        get_broadcast_threshold(stored_df) / max(estimated_bytes(stored_df), 1),
    )
    return [
        key_hash
        for key_hash, _ in counts_df.filter(
            F.col("count") > sample_size * hot_fraction
        ).collect()
    ]


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # The hash is a tiebreaker that lets long runs of ties be split. Spark resamples the range bounds
    # on each evaluation, so materialize the partitions before deriving anything from them.
    partitioned_df = df.repartitionByRange(
        *group_cols, *order_by, F.xxhash64(*df.columns)
    )
    return materialize(partitioned_df.withColumn(_PARTITION_ID, F.spark_partition_id()))


def _repartition_by_id(partitioned_df: DataFrame) -> DataFrame:
    # The window's default hash partitioning could assign several range partitions to the same task.
    return partitioned_df.repartitionById(
        get_shuffle_partitions(partitioned_df), F.col(_PARTITION_ID)
    )


def _partition_window(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(_PARTITION_ID, *group_cols).orderBy(*order_by)


def _with_cross_partition_aggregates(
    df: DataFrame,
    partitioned_df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a struct of each key's aggregates over the partitions ``before`` and ``after`` the current one."""
    window = Window.partitionBy(*keys).orderBy(_PARTITION_ID)
    other_partition_aggs = F.struct(
        agg_func("_part")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        agg_func("_part")
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("after"),
    )
    # Keep only keys that span partitions, which leaves at most two rows per partition.
    corrections_df = (
        partitioned_df.groupBy(*keys, _PARTITION_ID)
        .agg(agg_func(value).alias("_part"))
        .select(*keys, _PARTITION_ID, other_partition_aggs.alias(output_col))
        .filter(F.coalesce(f"{output_col}.before", f"{output_col}.after").isNotNull())
    )
    return join_null_safe(
        df, F.broadcast(corrections_df), [*keys, _PARTITION_ID], "left"
    )
