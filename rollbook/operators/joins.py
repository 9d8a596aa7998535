"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Spark's AQE skew join optimization does not apply when one side of the join is an aggregate, or when the next
step reuses the join's partitioning. Both are common here, so hot keys are split explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sizes import (
    fits_broadcast,
    materialize_for_size_stats,
    get_shuffle_partitions,
)

ROWS_PER_TASK = 100_000

# Only the most frequent keys are split; any other key accounts for under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 65_536

# Expected row count in the hot key sample for a key with exactly one task's worth of rows.
_SAMPLE_PER_TASK = 200


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Uses a broadcast join if the lookup is small, and a salted join otherwise.
    If the lookup's size cannot be estimated, pass a table as ``sized_like`` to give an upper bound.
    """
    if fits_broadcast(lookup_df if sized_like is None else sized_like):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the hash and salt bucket count of up to ``_MAX_HOT_KEYS`` keys that exceed ``rows_per_task``."""
    num_buckets = F.least(
        F.ceil(F.col("count") / rows_per_task), F.lit(_MAX_SALT_BUCKETS)
    ).cast("int")
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
        .select("_key_hash", num_buckets.alias("_ways"))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    heavy: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``df`` to spread them across tasks.

    Only lookup rows with hot keys are replicated, once per salt bucket. Joins on the same DataFrame can
    pass a shared ``find_hot_keys`` result as ``heavy`` to avoid recounting. With ``may_broadcast=False``,
    neither side is broadcast through the driver, regardless of its compressed size.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys_df = F.broadcast(
        find_hot_keys(df, keys, rows_per_task) if heavy is None else heavy
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        annotated_df = side_df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return annotated_df.select(*side_df.columns, salt.alias("_salt"))

    num_buckets = F.coalesce("_ways", F.lit(1))
    # Unlike a random salt, this is deterministic across task retries. The column values spread rows
    # from the same partition, and the partition id spreads exact duplicates.
    hash_cols = (
        name for name, dtype in df.dtypes if not dtype.startswith(("array", "map"))
    )
    salted_df = add_salt(
        df, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_buckets)
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(
        replicated_df if may_broadcast else replicated_df.hint("merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` as ``split_join`` expects. Aggregating by these keys needs no further shuffle."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def split_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    distinct: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner or left join without reshuffling ``lookup_df``.

    The lookup should be partitioned with ``repartition_by_key`` and have few rows per key. Hot keys use a
    broadcast join and all other keys use a sort-merge join. Sampling affects only a key's join strategy,
    never the result. With ``distinct``, the same shuffle also deduplicates ``df``.
    """
    samples_per_task = min(_SAMPLE_PER_TASK, rows_per_task)
    hot_keys_df = find_hot_keys(
        df.select(*keys).sample(samples_per_task / rows_per_task, seed=0),
        keys,
        samples_per_task,
    )
    hot_hashes = [key_hash for key_hash, _ in hot_keys_df.collect()]

    def join_subset(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return (left_df.distinct() if distinct else left_df).join(
            right_df, list(keys), how
        )

    if not hot_hashes:
        return join_subset(repartition_by_key(df, keys), lookup_df.hint("merge"))
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    non_hot_df = join_subset(
        repartition_by_key(df.filter(~is_hot), keys), lookup_df.hint("merge")
    )
    return non_hot_df.unionByName(
        join_subset(df.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row, without shuffling a whole group to one task as a window would.

    The keys must not be null.
    """
    agg_df = df.groupBy(*keys).agg(*agg_exprs)
    if sized_like is not None and fits_broadcast(sized_like):
        return lookup_join(df, agg_df, keys, sized_like=sized_like)
    return lookup_join(df, materialize_for_size_stats(agg_df), keys)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality. Right and full joins are not supported."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
