"""Warehouse table writes are atomic, retryable and non-destructive."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from rollbook.sources.folders import Folder
from rollbook.sources.tables import IDENTITY_MAP, REGISTRATIONS, Table
from rollbook.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted, utc

NOTES = Table("tests", "notes", "id INT NOT NULL, note STRING", key=("id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.ddl, rows)


def test_create_preserves_existing_rows(warehouse, notes):
    assert not warehouse.exists(NOTES)
    warehouse.create(NOTES)
    assert warehouse.read(NOTES).dtypes == [("id", "int"), ("note", "string")]
    warehouse.append(NOTES, notes((1, "a")))
    warehouse.create(NOTES)
    assert collect_sorted(Warehouse(warehouse.spark, warehouse.root).read(NOTES)) == [
        (1, "a")
    ]


def test_not_null_violation_fails_write_and_leaves_table_unchanged(warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")))
    with pytest.raises(Exception, match="notes.id must not be null"):
        warehouse.replace(NOTES, notes((2, "b"), (None, "c")).repartition(2), "retried")
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "a")]
    warehouse.replace(NOTES, notes((2, "b")), "retried")
    assert collect_sorted(warehouse.read(NOTES)) == [(2, "b")]


def test_read_ignores_uncommitted_writes(warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")))
    warehouse.replace(NOTES, notes((2, "b")), "stopped")
    next(Path(warehouse.location(NOTES)).glob("*.stopped.*/_SUCCESS")).unlink()
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "a")]


def test_append_with_same_label_is_idempotent(warehouse, notes):
    for _ in range(2):
        assert collect_sorted(warehouse.append(NOTES, notes((1, "a")), "batch-1")) == [
            (1, "a")
        ]
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "a")]


def test_rejects_path_traversal_in_label(warehouse, notes):
    with pytest.raises(ValueError, match="label"):
        warehouse.append(NOTES, notes((1, "a")), "../elsewhere")


def test_plain_parquet_read_matches_table_after_mixed_writes(spark, warehouse, notes):
    warehouse.append(NOTES, notes((0, "first"), (1, "untouched")))
    snapshot_df = warehouse.read(NOTES)
    for batch_id in range(3):
        warehouse.upsert(
            NOTES,
            notes((0, f"v{batch_id}"), (2, None), (3, "to go")),
            f"batch-{batch_id}",
        )
    warehouse.upsert(NOTES, notes((0, "replayed")), "batch-0")
    warehouse.upsert(NOTES, notes())
    warehouse.replace_where(
        NOTES, notes((4, "instead")), notes((9, "to go")).select("note")
    )
    warehouse.append(NOTES, notes((5, "last")))

    expected = [(0, "v2"), (1, "untouched"), (2, None), (4, "instead"), (5, "last")]
    assert collect_sorted(warehouse.read(NOTES)) == expected
    assert (
        collect_sorted(spark.read.parquet(warehouse.location(NOTES)), *NOTES.columns)
        == expected
    )
    assert len(warehouse.superseded(NOTES)) == 5
    assert collect_sorted(snapshot_df) == [(0, "first"), (1, "untouched")]


def test_upsert_interrupted_before_base_rewrite_leaves_table_unchanged(
    warehouse, notes
):
    warehouse.append(NOTES, notes((1, "a"), (2, "b")))
    warehouse.upsert(NOTES, notes((2, "lost")), "retried")
    next(Path(warehouse.location(NOTES)).glob("write=base.*/_SUCCESS")).unlink()
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "a"), (2, "b")]
    warehouse.upsert(NOTES, notes((2, "c")), "retried")
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "a"), (2, "c")]


def test_late_history_import_does_not_duplicate_keys(warehouse, notes):
    warehouse.append(NOTES, notes((1, "loaded")))
    warehouse.take_over({NOTES: notes((1, "old"), (2, "old"))})
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "loaded"), (2, "old")]


def test_sole_writer_caches_table_listing(spark, warehouse, notes, monkeypatch):
    listed_uris, find = [], Folder.find
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: listed_uris.append(folder.uri) or find(folder, pattern),
    )
    writer = Warehouse(spark, warehouse.root, sole_writer=True)
    writer.append(NOTES, notes((1, "a")), "first")
    writer.upsert(NOTES, notes((1, "b")))
    writer.insert_new(NOTES, notes((1, "c"), (2, "c")))
    assert (
        collect_sorted(writer.read(NOTES)) == [(1, "b"), (2, "c")]
        and len(listed_uris) == 1
    )


def test_incremental_read_prunes_earlier_month_partitions(spark, warehouse):
    table = Table(
        "tests", "loads", "loaded_at TIMESTAMP NOT NULL", dated_by="loaded_at"
    )
    rows = [
        (utc(text),)
        for text in (
            "2026-04-30 23:59",
            "2026-05-01 00:00",
            "2026-05-01 00:01",
            "2026-07-01",
        )
    ]
    warehouse.append(table, make_df(spark, table.ddl, rows))
    for file in Path(warehouse.location(table)).glob("*/load_month=2026-04/*.parquet"):
        # Corrupt the file so the read fails unless this partition is pruned.
        file.write_text("not Parquet")
    assert (
        file
        and collect_sorted(warehouse.read(table, loaded_after=utc("2026-05-01")))
        == rows[2:]
    )


def test_partition_column_preserves_nulls_and_numeric_strings(warehouse, notes):
    partitioned_table = replace(NOTES, partition_by=("note",), cluster_by=("id",))
    warehouse.append(partitioned_table, notes((1, "007"), (2, None)))
    warehouse.append(partitioned_table, notes())
    warehouse.append(partitioned_table, notes((3, "2025-05")))
    assert collect_sorted(warehouse.read(partitioned_table)) == [
        (1, "007"),
        (2, None),
        (3, "2025-05"),
    ]
    assert list(Path(warehouse.location(partitioned_table)).glob("*/note=2025-05"))


def test_identity_map_is_stored_outside_warehouse_root(spark):
    warehouse = Warehouse(spark, "/lake/tables")
    assert Path(warehouse.location(REGISTRATIONS)).is_relative_to("/lake/tables")
    assert not Path(warehouse.location(IDENTITY_MAP)).is_relative_to("/lake/tables")
