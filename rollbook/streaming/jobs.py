"""Streaming jobs. Each produces the same tables as its batch equivalent, regardless of micro-batch boundaries.

No job sets a watermark: files are re-sent and reports restated months later, and late data must not be
dropped. Each job therefore retains one entry per key, in Spark's state store or in a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.bronze.exports import Exports
from rollbook.functions.numbers import total
from rollbook.functions.times import week_start
from rollbook.gold.dimensions import learners
from rollbook.marketing.feeds import SILVER_MARKETING
from rollbook.marketing.reach import METRIC_KEY, GOLD_MARKETING, reach_figures
from rollbook.operators.joins import lookup_join
from rollbook.operators.merge import get_rows_to_upsert, get_rows_to_insert
from rollbook.reports.operations import compute_daily_counts
from rollbook.silver.identity import (
    filter_superseding_candidates,
    identity_claims,
    merge_identities,
    select_latest_candidates,
)
from rollbook.silver.load import load_uploads
from rollbook.silver.loader import Loader
from rollbook.silver.routing import LOADERS, is_routed
from rollbook.sources.landing import read_landing_folder
from rollbook.sources.tables import BRONZE, DIM_LEARNER, GOLD, SECURE, SILVER, Table
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.dedup import deduplicate_stream
from rollbook.streaming.sinks import Sink

# File paths already picked up by a stream, whether or not they loaded successfully.
RECEIVED_FILES = Table(
    BRONZE, "received_files", "source_file STRING NOT NULL", key=("source_file",)
)

# The source submission for each streamed learner's name. Later batches must supersede it to update the name.
IDENTITY_CANDIDATES = Table(
    SECURE,
    "identity_claims",
    """learner_id STRING NOT NULL, email_canonical STRING NOT NULL, full_name_raw STRING NOT NULL,
    arrived_at TIMESTAMP NOT NULL, source_file STRING NOT NULL, row_idx BIGINT NOT NULL""",
    key=("learner_id",),
)

DISTINCT_SCORES = Table(
    SILVER,
    "scores_distinct",
    """source_file STRING NOT NULL, learner_identifier STRING NOT NULL, cohort STRING NOT NULL,
    field STRING, quiz_score DOUBLE, ka_score DOUBLE, learning_minutes DOUBLE""",
)

DAILY_HEALTH = Table(
    GOLD,
    "load_health_daily",
    """area STRING NOT NULL, log_date DATE NOT NULL, runs BIGINT, failed_runs BIGINT,
    loaded_rows BIGINT, rejected_rows BIGINT, alert BOOLEAN""",
    key=("area", "log_date"),
)

REACH_FIGURES = Table(
    SILVER_MARKETING,
    "reach_figures",
    """account_id BIGINT NOT NULL, channel STRING NOT NULL, metric_date DATE NOT NULL, item STRING,
    metric STRING NOT NULL, metric_value BIGINT""",
    key=METRIC_KEY,
)

WEEKLY_REACH = Table(
    GOLD_MARKETING,
    "account_reach_weekly",
    """account_id BIGINT NOT NULL, channel STRING NOT NULL, week_start DATE NOT NULL, reach BIGINT,
    days_reported BIGINT""",
    key=("account_id", "channel", "week_start"),
)


def ingest_upload_stream(
    uploads: DataFrame,
    sink: Sink,
    run_time: datetime | None = None,
    loaders: Sequence[Loader] = LOADERS,
) -> StreamingQuery:
    """Process each uploaded file once, ignoring duplicate notifications even if the file failed to load.

    Batches are timestamped with ``run_time`` if given, otherwise with their processing time.
    """
    return sink.for_each_batch(
        uploads, partial(_load_new_uploads, sink.warehouse, run_time, loaders)
    )


def watch_folder(
    landing_path: str,
    sink: Sink,
    run_time: datetime | None = None,
    loaders: Sequence[Loader] = LOADERS,
) -> StreamingQuery:
    """Poll a landing directory on each micro-batch and load new files as ``ingest_upload_stream`` does.

    The rate source only triggers polling, since a file source would skip empty and hidden files.
    """
    warehouse = sink.warehouse

    def poll_landing_folder(_tick: DataFrame, label: str) -> None:
        _load_new_uploads(
            warehouse,
            run_time,
            loaders,
            read_landing_folder(warehouse.spark, landing_path),
            label,
        )

    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return sink.for_each_batch(ticks, poll_landing_folder)


def maintain_identity_map(
    rows: DataFrame, files: DataFrame, sink: Sink, run_time: datetime
) -> StreamingQuery:
    """Merge identities from a stream of export rows, using the static file metadata in ``files``."""
    warehouse = sink.warehouse

    def merge_batch(batch: DataFrame, label: str) -> None:
        candidates = select_latest_candidates(identity_claims(Exports(files, batch)))
        updates = filter_superseding_candidates(
            warehouse.read(IDENTITY_CANDIDATES), candidates
        )
        merge_identities(
            warehouse.upsert(IDENTITY_CANDIDATES, updates, label),
            warehouse,
            run_time,
            label,
        )

    return sink.for_each_batch(rows, merge_batch)


def maintain_learners(registrations: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update the learner dimension. The stream must include the full registration history."""
    return sink.store(learners(registrations), DIM_LEARNER)


def append_distinct_scores(scores: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate scores within each source file and append the first occurrence of each."""
    return sink.store(
        deduplicate_stream(DISTINCT_SCORES.conform(scores)), DISTINCT_SCORES
    )


def monitor_loads(run_log: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update the daily counts and alert flag for each landing area."""

    def accumulate_daily_counts(new_runs: DataFrame) -> DataFrame:
        batch_counts = compute_daily_counts(new_runs)
        merge_funcs = {
            name: add for name in batch_counts.columns if name not in DAILY_HEALTH.key
        }
        daily_counts = get_rows_to_upsert(
            sink.warehouse.read(DAILY_HEALTH),
            batch_counts,
            DAILY_HEALTH.key,
            merge_funcs,
        )
        return daily_counts.withColumn("alert", F.col("failed_runs") > 0)

    return sink.store(
        deduplicate_stream(run_log), DAILY_HEALTH, prepare=accumulate_daily_counts
    )


def maintain_weekly_reach(metrics: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update each account's weekly reach.

    Streaming state tracks the current value of each metric. A restatement can lower a total, so the
    weeks affected by a batch are recomputed from the stored metrics.
    """
    warehouse = sink.warehouse
    week_key = WEEKLY_REACH.key

    def with_week_start(df: DataFrame) -> DataFrame:
        return df.withColumn("week_start", week_start("metric_date"))

    def recompute_weekly_reach(updated_metrics: DataFrame, label: str) -> None:
        affected_weeks = with_week_start(updated_metrics).select(*week_key).distinct()
        # Reports mostly restate recent days, and a literal lower bound lets the scan skip older files.
        (earliest_week,) = affected_weeks.agg(F.min("week_start")).first()
        stored_metrics = warehouse.read(REACH_FIGURES).filter(
            F.col("metric_date") >= F.lit(earliest_week)
        )
        weekly_totals = (
            lookup_join(
                with_week_start(stored_metrics), affected_weeks, week_key, "left_semi"
            )
            .groupBy(*week_key)
            .agg(
                total("metric_value").alias("reach"),
                F.count_distinct("metric_date").alias("days_reported"),
            )
        )
        warehouse.upsert(WEEKLY_REACH, weekly_totals, label)

    return sink.store(
        reach_figures(metrics), REACH_FIGURES, then=recompute_weekly_reach
    )


def _load_new_uploads(
    warehouse: Warehouse,
    run_time: datetime | None,
    loaders: Sequence[Loader],
    uploads: DataFrame,
    label: str,
) -> None:
    paths = uploads.filter(is_routed(loaders)).select("source_file").distinct()
    new_paths = get_rows_to_insert(
        warehouse.read(RECEIVED_FILES), paths, RECEIVED_FILES.key
    )
    if label in warehouse.labels(RECEIVED_FILES) or not new_paths.isEmpty():
        new_uploads = uploads.join(
            warehouse.append(RECEIVED_FILES, new_paths, label),
            "source_file",
            "left_semi",
        )
        load_uploads(
            new_uploads,
            warehouse,
            run_time or datetime.now().astimezone(),
            loaders=loaders,
            batch_id=label,
        )
