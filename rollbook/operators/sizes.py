"""Broadcast and partitioning helpers based on Spark's DataFrame size estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import materialize

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 1024**2


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= get_broadcast_threshold(df)


def get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def count_and_bytes(df: DataFrame, text_col: str) -> tuple[int, int]:
    """Return the row count and the uncompressed size of ``text_col`` in bytes. Triggers a Spark job."""
    return tuple(
        df.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length(text_col)))).first()
    )


def materialize_for_size_stats(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup to get accurate size statistics, unless it can already be broadcast.

    Spark estimates an aggregate to be about as large as its input. This is usually far too high, and
    would cause the other side of the join to be shuffled too.
    """
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], bytes_per_task: int
) -> DataFrame:
    """Repartition by unique keys to parallelize work that is expensive relative to its input size."""
    num_partitions = min(
        math.ceil(estimated_bytes(df) / bytes_per_task), get_shuffle_partitions(df)
    )
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a scan is too small to be split across all cores."""
    return (
        estimated_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    )
