"""List files in a landing directory and defer reading their content until it is needed.

Spark's file sources silently skip empty files and names that start with ``_`` or ``.``, so this module
uses PyArrow's file systems instead: local, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from rollbook.functions.times import utc_timestamp_literal
from rollbook.operators.sizes import get_shuffle_partitions
from rollbook.sources.folders import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_landing_folder(
    spark: SparkSession, root: str, *, since: datetime | None = None
) -> DataFrame:
    """List files under ``root`` as uploads with relative paths, excluding those modified before ``since``.

    Instead of ``content``, each row has the ``landing`` URI that ``with_content`` uses to read the file.
    """
    landing_uri = quote(re.sub("^s3a:", "s3:", Folder(spark, root).uri), safe=":/@")
    file_system, base_path = FileSystem.from_uri(landing_uri)
    files = [
        info
        for info in file_system.get_file_info(FileSelector(base_path, recursive=True))
        if info.is_file
    ]
    listing = {
        "source_file": pa.array(
            [info.path.removeprefix(base_path).lstrip("/") for info in files],
            pa.string(),
        ),
        "arrived_at": pa.array(
            [info.mtime for info in files], pa.timestamp("us", "UTC")
        ),
    }
    uploads = spark.createDataFrame(pa.table(listing)).withColumn(
        "landing", F.lit(landing_uri)
    )
    return (
        uploads.filter(F.col("arrived_at") >= utc_timestamp_literal(since))
        if since
        else uploads
    )


def is_listing(uploads: DataFrame) -> bool:
    return "content" not in uploads.columns


def with_content(uploads: DataFrame) -> DataFrame:
    """Read listed files into a ``content`` column on the executors. Unreadable files get null content."""
    if not is_listing(uploads):
        return uploads
    schema = StructType(
        [*uploads.drop("landing").schema, StructField("content", BinaryType())]
    )
    return uploads.repartition(
        get_shuffle_partitions(uploads), "source_file"
    ).mapInArrow(_fetch_content, schema)


def _fetch_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        locations = {
            uri: FileSystem.from_uri(uri)
            for uri in batch["landing"].unique().to_pylist()
        }
        metadata = batch.drop_columns("landing")
        for index, upload in enumerate(
            batch.select(["landing", "source_file"]).to_pylist()
        ):
            file_system, base_path = locations[upload["landing"]]
            try:
                with file_system.open_input_file(
                    f"{base_path}/{upload['source_file']}"
                ) as file:
                    content = file.read()
            except OSError:
                content = None
            yield metadata.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
