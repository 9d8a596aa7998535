"""Helpers for running Python functions over Arrow batches on executors, in chunks of a few megabytes.

Spark strings can contain invalid UTF-8 but Python strings cannot, so invalid bytes are replaced with U+FFFD.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import scratch_path
from rollbook.sources.folders import Folder

# Splitting text into words uses about ten times the input size in memory.
CHUNK_BYTES = 4 * 1024**2

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, scratch_path(spark, "code"))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.add_file(zip_name, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{zip_name}")
    _shipped_app_ids.add(sc.applicationId)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``chunk_bytes`` in size excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_chunks(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches bounded by the byte size of ``text_col``. It may return any number of rows."""
    ship_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[text_col]):
                yield func(batch[chunk])
        _release_memory()

    sanitized_cols = {
        name: F.make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(sanitized_cols).mapInArrow(process_batches, schema)


def map_text_column(
    spark: SparkSession,
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded chunks of a named text column or a binary expression."""
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts):
                yield func(texts[chunk])
        _release_memory()

    input_col = F.make_valid_utf8(text_col) if isinstance(text_col, str) else text_col
    # The UDF is deterministic. Marking it otherwise only stops the optimizer from re-evaluating it for a filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(input_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _release_memory() -> None:
    """Release unused Arrow memory, which the pool would otherwise retain when the worker is reused."""
    pa.default_memory_pool().release_unused()
