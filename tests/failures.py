"""Fault injection that simulates losing shuffle files to an executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.01


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Unregister all map outputs once per observed active job, forcing Spark to recompute them."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event, affected_job_ids = Event(), set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    injection_future.result()
    assert affected_job_ids, "A run without any loss would prove nothing."
