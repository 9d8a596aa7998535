"""Streaming deduplication that handles arbitrarily late data and heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires output mode ``update``.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task. Partial aggregation combines
    duplicates before the shuffle, and a row is new if all its occurrences are in the same micro-batch.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
