"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    dfs_by_name: Mapping[str, DataFrame],
    label_col: str,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Union the selected columns of each DataFrame, with its name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), *columns)
        for name, df in dfs_by_name.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it needs no Python worker."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )
