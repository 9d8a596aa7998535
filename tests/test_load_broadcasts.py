"""Tests that load broadcasts do not grow with the run log or stored rows, since they pass through the driver."""

from __future__ import annotations

import pytest

from rollbook.plans import RUN_TIME, ingestion, seed_history
from rollbook.silver.activity import ACTIVITY_LOADER
from rollbook.silver.load import LoadJob, load_exports
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import ACTIVITY, RUN_LOG
from rollbook.sources.warehouse import Warehouse
from tests.support import make_exports, sha256, collect_sorted, write_dataset
from tests.test_plan_shapes import collect_exchanges

PENDING_UPLOAD_COUNT = 400


@pytest.fixture
def moved(monkeypatch):
    """Capture the shuffle and broadcast exchanges of every DataFrame appended to a warehouse."""
    exchanges, original_append = [], Warehouse.append

    def append_spy(warehouse, table, rows, label=None):
        exchanges.extend(collect_exchanges(table.conform(rows)))
        return original_append(warehouse, table, rows, label)

    monkeypatch.setattr(Warehouse, "append", append_spy)
    return exchanges


@pytest.fixture(scope="module")
def long_listing(spark, tmp_path_factory):
    """Return a session and a dataset whose file listing is too large to broadcast. Each file has one invalid row."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    # The email address and name are synthetic.
    sheet = [
        ["Email", "student", "Cohort", "Quiz score"],
        ["a@b.example", "Ana"],
        ["", ""],
    ]
    paths = [
        f"{('forms/', 'khan/')[i % 2]}{sha256(str(i))[:16]}.csv" for i in range(4000)
    ]
    log = [
        ("run", path, "SUCCESS", 1, 1, None, RUN_TIME)
        for path in paths[PENDING_UPLOAD_COUNT:]
    ]
    return session, write_dataset(
        tmp_path_factory.mktemp("listing"), {RUN_LOG: log}, dict.fromkeys(paths, sheet)
    )


def test_rows_from_interrupted_load_are_not_broadcast(spark, warehouse, moved):
    exports = make_exports(spark, {"khan.csv": [["student"], ["a"], ["b"]]})
    LoadJob(exports, warehouse, RUN_TIME, [ACTIVITY_LOADER]).store_silver()
    load_exports(exports, warehouse, RUN_TIME, loaders=[ACTIVITY_LOADER])
    assert collect_sorted(warehouse.read(ACTIVITY), "learner_identifier") == [
        ("a",),
        ("b",),
    ]
    assert not any(
        "row_idx" in columns
        for kind, columns, _ in moved
        if kind == "BroadcastExchange"
    )


def test_pending_files_are_computed_once_per_load(long_listing, monkeypatch):
    dataset = Dataset(*long_listing)
    warehouse = seed_history(Warehouse.in_scratch(long_listing[0]), dataset, RUN_LOG)
    analyzed_plans = []
    original_append = warehouse.append

    def append_spy(table, rows, label=None):
        analyzed_plans.append(rows._jdf.queryExecution().analyzed().toString())
        return original_append(table, rows, label)

    monkeypatch.setattr(warehouse, "append", append_spy)
    assert (
        load_exports(
            dataset.exports, warehouse, RUN_TIME, loaders=[ACTIVITY_LOADER]
        ).files.count()
        == PENDING_UPLOAD_COUNT // 2
    )
    assert analyzed_plans and not any(
        "Relation [run_id" in plan for plan in analyzed_plans
    )


def test_quarantine_does_not_broadcast_headers_cells_or_files_of_other_loaders(
    long_listing, moved
):
    assert ingestion.quarantine_rows(*long_listing).count() == PENDING_UPLOAD_COUNT
    broadcasts = [
        (columns, count)
        for kind, columns, count in moved
        if kind == "BroadcastExchange" and count
    ]
    assert not any(columns & {"header", "cells"} for columns, _ in broadcasts)
    assert max(count for _, count in broadcasts) <= PENDING_UPLOAD_COUNT // 2
