"""The steps of a ``MERGE``, as DataFrame operations. Keys must be unique and not null."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ranking import with_position
from rollbook.operators.sizes import fits_broadcast

# Computes a matched row's new column value from the stored and incoming values.
UpdateRule = Callable[[Column, Column], Column]


def keep_stored(stored: Column, _incoming: Column) -> Column:
    return stored


def take_incoming(_stored: Column, incoming: Column) -> Column:
    return incoming


def prune_target(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the target rows that match a source key.

    Pruning a large target with a small source avoids shuffling the entire target during the merge.
    """
    if fits_broadcast(target_df) or not fits_broadcast(source_df):
        return target_df
    return target_df.join(
        F.broadcast(source_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def get_rows_to_insert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, for an insert-only merge."""
    return source_df.join(
        prune_target(target_df, source_df, keys), list(keys), "left_anti"
    )


def get_rows_to_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, UpdateRule],
) -> DataFrame:
    """Return the rows that an upsert needs to write.

    Matched rows take the source values, including nulls, except where ``on_match`` defines a rule. Only
    target columns with a rule are read. If every non-key column has a rule, unchanged rows are skipped.
    """
    stored_df = prune_target(target_df, source_df, keys).select(
        *keys, F.struct(*on_match).alias("_stored")
    )
    is_matched = F.col("_stored").isNotNull()
    update_exprs = {
        name: F.when(is_matched, rule(F.col(f"_stored.{name}"), F.col(name))).otherwise(
            F.col(name)
        )
        for name, rule in on_match.items()
    }
    upsert_df = source_df.join(stored_df, list(keys), "left").withColumns(update_exprs)
    if set(source_df.columns) == {*keys, *on_match}:
        upsert_df = upsert_df.filter(~F.struct(*on_match).eqNullSafe(F.col("_stored")))
    return upsert_df.drop("_stored")


def get_new_dimension_members(
    dimension_df: DataFrame, source_df: DataFrame, name_col: str, id_col: str
) -> DataFrame:
    """Return distinct names missing from the dimension, with surrogate keys in name order after its max id."""
    new_members_df = get_rows_to_insert(
        dimension_df, source_df.select(name_col).distinct(), [name_col]
    )
    max_id = dimension_df.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered_df = with_position(new_members_df, [name_col], id_col)
    return numbered_df.select((F.col(id_col) + max_id).alias(id_col), name_col)
