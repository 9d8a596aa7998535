"""Replay a stored table through each streaming job, with one restart, and return the final output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.frames import union_labelled
from rollbook.plans import RUN_TIME, seed_history
from rollbook.plans.ingestion import get_pending_exports
from rollbook.session import scratch_path
from rollbook.silver.routing import LOADERS
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import DIM_LEARNER, IDENTITY_MAP, RUN_LOG
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import jobs
from rollbook.streaming.replay import replay
from rollbook.streaming.sinks import Sink


def stream_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest a stream of uploads and return the status and row counts per new file and loader."""
    data = Dataset(spark, data_dir)
    sink = _create_sink(spark)
    warehouse = seed_history(sink.warehouse, data, RUN_LOG, IDENTITY_MAP)
    replay(
        data.uploads, lambda uploads: jobs.ingest_upload_stream(uploads, sink, run_time)
    )

    silver = {loader.name: warehouse.read(loader.table) for loader in LOADERS}
    rejects = {loader.name: warehouse.read(loader.rejects_table) for loader in LOADERS}
    outputs = {
        "silver_rows": union_labelled(silver, "loader", ["source_file"]),
        "reject_rows": union_labelled(rejects, "loader", ["source_file"]),
        "log_rows": warehouse.read(RUN_LOG).dropna(subset="loader"),
    }
    return (
        union_labelled(outputs, "output")
        .groupBy("source_file", "loader")
        .agg(
            F.max("status").alias("status"),
            *(
                F.count_if(F.col("output") == output).alias(output)
                for output in outputs
            ),
        )
    )


def stream_identity_map(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Update the identity map from a stream of pending form rows that arrive out of order."""
    data = Dataset(spark, data_dir)
    sink = _create_sink(spark)
    exports = get_pending_exports(data)
    seed_history(sink.warehouse, data, IDENTITY_MAP)
    replay(
        exports.rows,
        lambda df: jobs.maintain_identity_map(df, exports.files, sink, run_time),
    )
    return sink.warehouse.read(IDENTITY_MAP)


def stream_dim_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the learner dimension from a stream of registrations, including late-arriving rows."""
    sink = _create_sink(spark)
    replay(
        Dataset(spark, data_dir).registrations,
        lambda df: jobs.maintain_learners(df, sink),
    )
    return sink.warehouse.read(DIM_LEARNER).drop("counted_until")


def stream_score_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the score stream, emitting each score exactly once however late duplicates arrive."""
    sink = _create_sink(spark)
    replay(
        Dataset(spark, data_dir).scores,
        lambda df: jobs.append_distinct_scores(df, sink),
    )
    return sink.warehouse.read(jobs.DISTINCT_SCORES)


def stream_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily run counts and an alert flag per landing area."""
    sink = _create_sink(spark)
    replay(Dataset(spark, data_dir).run_log, lambda df: jobs.monitor_loads(df, sink))
    return sink.warehouse.read(jobs.DAILY_HEALTH)


def stream_marketing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly reach per account, applying restatements of earlier days."""
    metrics = Dataset(spark, data_dir).marketing_metrics
    sink = _create_sink(spark)
    replay(metrics, lambda df: jobs.maintain_weekly_reach(df, sink))
    return sink.warehouse.read(jobs.WEEKLY_REACH)


def _create_sink(spark: SparkSession) -> Sink:
    return Sink(Warehouse.in_scratch(spark), scratch_path(spark, "progress"))
