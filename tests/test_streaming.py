"""Streaming jobs process each row exactly once despite late data, duplicates and batch replays."""

from __future__ import annotations

import os

import pyarrow.parquet as parquet
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.plans import RUN_TIME, streams, streams_sql
from rollbook.silver.registrations import REGISTRATIONS_LOADER
from rollbook.sources import tables
from rollbook.sources.dataset import UPLOADS_DDL
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import jobs
from rollbook.streaming.replay import read_parquet_stream, replay
from rollbook.streaming.sinks import Sink
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    collect_sorted,
    utc,
)


def fail_once_after(monkeypatch, table: tables.Table, batch: int) -> list[str]:
    """Raise once after the batch is written to the table. Return a list that captures the write's label."""
    failed_labels = []

    def inject_failure(write):
        def wrapper(self, target, rows, label=None):
            written_df = write(self, target, rows, label)
            if (
                target == table
                and not failed_labels
                and label
                and label.endswith(f"-{batch}")
            ):
                failed_labels.append(label)
                raise OSError("connection lost")
            return written_df

        return wrapper

    for method in ("append", "upsert"):
        monkeypatch.setattr(
            Warehouse, method, inject_failure(getattr(Warehouse, method))
        )
    return failed_labels


def with_restart_on_failure(start_job):
    def start(stream):
        query = start_job(stream)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "connection lost" in str(error)
            return start_job(stream)
        return query

    return start


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_dim_learner", tables.DIM_LEARNER),
        ("stream_score_dedup", jobs.DISTINCT_SCORES),
        ("stream_load_health", jobs.DAILY_HEALTH),
        ("stream_marketing_reach", jobs.REACH_FIGURES),
        ("stream_identity_map", jobs.IDENTITY_CANDIDATES),
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_dir, monkeypatch, name, table):
    failed_labels = fail_once_after(monkeypatch, table, batch=1)
    monkeypatch.setattr(
        streams,
        "replay",
        lambda rows, job: replay(rows, with_restart_on_failure(job), 4),
    )
    result = getattr(streams, name)(spark, awkward_dir)
    assert failed_labels
    assert_matches_sql(result, getattr(streams_sql, name.upper()), awkward_dir)


def test_stream_reads_late_file_with_old_mtime(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    sink = Sink(warehouse, str(tmp_path / "progress"))
    batch_counts = []
    landing_dir.mkdir()
    for day in ("2026-06-01", "2024-01-01"):
        parquet.write_table(make_arrow_table("n INT", [(1,)]), landing_dir / day)
        os.utime(landing_dir / day, (utc(day).timestamp(),) * 2)
        stream = read_parquet_stream(spark, str(landing_dir), "n INT")
        sink.for_each_batch(
            stream, lambda batch, _label: batch_counts.append(batch.count())
        ).awaitTermination()
    assert batch_counts == [1, 1]


def test_watch_folder_ingests_each_file_once_regardless_of_name_size_or_mtime(
    warehouse, tmp_path
):
    forms_dir = tmp_path / "landing" / "forms"
    sink = Sink(warehouse, str(tmp_path / "progress"))
    forms_dir.mkdir(parents=True)
    for files in ({"empty.csv": ""}, {"_late.csv": "Email\nana@school.example\n"}, {}):
        for name, text in files.items():
            (forms_dir / name).write_text(text)
            os.utime(forms_dir / name, (0, 0) if text else None)
        jobs.watch_folder(
            str(forms_dir.parent), sink, RUN_TIME, [REGISTRATIONS_LOADER]
        ).awaitTermination()
    assert collect_sorted(
        warehouse.read(tables.RUN_LOG), "source_file", "status", "message"
    ) == [
        ("forms/_late.csv", "SUCCESS", None),
        ("forms/empty.csv", "FAILED", "parse_error"),
    ]


def test_redelivered_and_replayed_uploads_are_loaded_once(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic files: one that loads and one with an unclosed quote, which stays pending.
    files = {
        "forms/a.csv": b"Email\nana@school.example\n",
        "forms/broken.csv": b'Email\n"ana',
    }
    uploads_df = make_df(
        spark,
        UPLOADS_DDL,
        [(path, utc("2026-06-01"), data) for path, data in files.items()],
    )
    input_dir = str(tmp_path / "inbox")
    sink = Sink(warehouse, str(tmp_path / "progress"))
    failed_labels = fail_once_after(monkeypatch, tables.RUN_LOG, batch=0)

    start = with_restart_on_failure(
        lambda stream: jobs.ingest_upload_stream(stream, sink, RUN_TIME)
    )
    for _ in range(2):
        uploads_df.write.mode("append").parquet(input_dir)
        start(read_parquet_stream(spark, input_dir, UPLOADS_DDL)).awaitTermination()

    assert failed_labels
    assert collect_sorted(warehouse.read(tables.RUN_LOG), "source_file", "status") == [
        ("forms/a.csv", "SUCCESS"),
        ("forms/broken.csv", "FAILED"),
    ]
    for table in (
        tables.REGISTRATIONS,
        tables.IDENTITY_MAP,
        tables.REJECTS["registrations"],
    ):
        assert warehouse.read(table).count() == 1, table.name
