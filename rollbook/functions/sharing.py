"""Reuse a large expression, or its result, without duplicating it in the query plan.

Spark's codegen inlines every use of an expression into one Java method. The JVM does not JIT-compile
methods over 8,000 bytes, and parsing a dozen cells is enough to hit that limit and run several times
slower. A lambda keeps one copy of the expression and evaluates its argument once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnTransform = Callable[[Column], Column]


def once(value: Column, *transforms: ColumnTransform) -> Column:
    """Apply transforms in order, evaluating each one's input once however often it is referenced."""
    return F.get(transform_elements(F.array(value), *transforms), 0)


def transform_elements(values: Column, *transforms: ColumnTransform) -> Column:
    """Apply the transforms in order to every element of an array."""
    for transform in transforms:
        values = F.transform(values, _unary(transform))
    return values


def transform_columns(
    df: DataFrame, columns: Sequence[str], *transforms: ColumnTransform
) -> DataFrame:
    """Apply the same transforms to each of the given columns, which must share a data type."""
    values = transform_elements(F.array(*columns), *transforms)
    passthrough_columns = (name for name in df.columns if name not in columns)
    element_exprs = (
        f"_values[{index}] AS {name}" for index, name in enumerate(columns)
    )
    return df.withColumn("_values", values).selectExpr(
        *passthrough_columns, *element_exprs
    )


def _unary(transform: ColumnTransform) -> ColumnTransform:
    # Prevent Spark from passing the element index as a function's optional second parameter.
    return lambda value: transform(value)
