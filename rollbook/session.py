"""Spark session configuration, shared scratch space and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.folders import Folder

K = TypeVar("K")
T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each shared directory used so far to this application's scratch subdirectory.
_scratch_folders: dict[str, str] = {}

# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One load generates more classes than the default codegen cache holds, and streaming reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless overridden by the cluster or the caller.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Without this, a small load is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams never drop late rows, so their state grows with the data and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path that every executor can reach, below ``spark.checkpoint.dir``.

    All such paths lie in one folder of this application's own making, which is removed when it ends.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = Path(tempfile.gettempdir()).as_uri()
    if shared_dir not in _scratch_folders:
        app_dir = f"{shared_dir.rstrip('/')}/rollbook-{uuid.uuid4().hex}"
        Folder(spark, app_dir).make_temporary()
        _scratch_folders[shared_dir] = app_dir
    return f"{_scratch_folders[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch space and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of the context. Lost blocks are recomputed."""
    try:
        for df in frames:
            df.persist()
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all to finish, and raise the first failure."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[K], T], items: Iterable[K]
) -> dict[K, T]:
    """Apply ``action`` to each item using ``run_concurrently`` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, (partial(action, item) for item in items)))
    )
