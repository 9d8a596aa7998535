"""Replay a stored table through a streaming job to bootstrap its state from historical data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollbook.session import scratch_path
from rollbook.sources.folders import Folder

# By default, the file source silently ignores files more than a week older than the newest file seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in a directory as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).options(**_MAX_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows, unchanged and in arbitrary order, through a job that stops once its input is consumed.

    Rows are delivered in two phases. The job terminates after the first and is restarted for the
    second, so it must resume from its checkpoint, as it does in scheduled runs.
    """
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    staging_dir = Folder(spark, f"{root}/waiting")
    input_dir = Folder(spark, f"{root}/inbox")
    # Assign batches round-robin by row position so duplicates are spread across batches.
    batched_df = df.withColumn("batch", F.monotonically_increasing_id() % num_batches)
    batched_df.write.partitionBy("batch").parquet(staging_dir.uri)

    batch_dirs = staging_dir.find("batch=*")
    files_per_batch = max(staging_dir.count_files() // num_batches, 1)
    midpoint = math.ceil(len(batch_dirs) / 2)
    for phase_dirs in filter(None, (batch_dirs[:midpoint], batch_dirs[midpoint:])):
        for batch_dir in phase_dirs:
            input_dir.take_in(f"{staging_dir.uri}/{batch_dir}")
        stream = read_parquet_stream(
            spark, input_dir.uri, batched_df.schema, files_per_batch
        )
        start_job(stream.drop("batch")).awaitTermination()
