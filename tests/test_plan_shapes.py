"""Test properties of physical plans and views that query results on small datasets cannot reveal."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest

from rollbook.plans import (
    RUN_TIME,
    audit,
    cleaning,
    ingestion,
    marketing,
    matching,
    reports,
)
from rollbook.silver.load import load_exports, load_uploads
from rollbook.sources.dataset import Dataset
from rollbook.sources.landing import read_landing_folder
from rollbook.sources.tables import RUN_LOG
from rollbook.sources.warehouse import Warehouse
from tests.support import data_dir, collect_sorted, write_dataset

PII_COLUMNS = {
    "email_canonical",
    "full_name_raw",
    "learner_identifier",
    "feedback_text",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        ingestion.scan_csv,
        ingestion.dry_run,
        cleaning.repair_text,
        audit.personal_data_audit,
        marketing.marketing_conversion,
        marketing.marketing_spikes,
        matching.resolve_learners,
        reports.learner_funnel,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spread_out, plan_of, job
):
    plan = plan_of(job(spread_out, data_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)


def test_large_file_listing_uses_salted_join(spread_out, plan_of):
    plan = plan_of(cleaning.normalize_gpa(spread_out, data_dir("sf0.001")))
    assert re.search(r"hashpartitioning\(source_file#\d+, _salt#", plan)


def test_path_filters_are_pushed_down_to_bronze_scan(spark, plan_of):
    plan = plan_of(cleaning.normalize_gpa(spark, data_dir("sf0.001")))
    assert re.search(
        r"bronze_rows.parquet\]\nPushedFilters: .*StringStartsWith\(source_file,forms/\)",
        plan,
    )


def test_report_prunes_unused_columns(spark, plan_of):
    plan = plan_of(reports.cohort_retention(spark, data_dir("sf0.001")))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<learner_id:string,program_selection:string,cohort_name:string>"
    ]


def test_only_authorised_view_exposes_pii(spark):
    for job in (
        reports.dash_admin,
        reports.dash_board,
        reports.dash_marketing,
        reports.dash_public,
    ):
        job(spark, data_dir("sf0.001"))
        columns = set(spark.table(job.__name__).columns)
        assert not columns & PII_COLUMNS
        assert job is reports.dash_admin or not columns & {"learner_id", "source_file"}
    assert "email_canonical" in spark.table("dash_admin_authorised").columns


def collect_exchanges(df) -> list[tuple[str, set[str], int]]:
    """Execute a DataFrame and return (node name, columns, row count) for each shuffle and broadcast exchange."""

    def walk(plan) -> Iterator[tuple[str, set[str], int]]:
        node_name = plan.nodeName()
        if node_name in ("Exchange", "BroadcastExchange"):
            metric = plan.metrics().apply(
                "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
            )
            yield node_name, set(plan.schema().fieldNames()), metric.value()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            yield from walk(
                plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
            )
        for i in range(plan.children().size()):
            yield from walk(plan.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def frugal(spark):
    """Return a session with a broadcast threshold that fits only a few dozen paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session


@pytest.mark.parametrize(
    "waiting", [4, 120], ids=["paths fit a broadcast", "only their hashes do"]
)
def test_rows_from_already_loaded_files_are_not_shuffled(frugal, tmp_path, waiting):
    sheet = [
        ["Email", "Start time", "student", "Cohort", "Quiz score"],
        *[["a@b.example", "5/1/2025", "a"]] * 5,
    ]
    paths = [
        f"{('forms/', 'scores/', 'khan/', 'feedback/')[i % 4]}{i}.csv"
        for i in range(3000)
    ]
    run_log = [
        ("run", path, "SUCCESS", 5, 0, None, RUN_TIME) for path in paths[waiting:]
    ]
    dataset = Dataset(
        frugal, write_dataset(tmp_path, {RUN_LOG: run_log}, dict.fromkeys(paths, sheet))
    )
    warehouse = Warehouse.in_scratch(frugal)
    warehouse.take_over({RUN_LOG: dataset.run_log})

    for loader, df in load_exports(
        dataset.exports, warehouse, RUN_TIME, dry_run=True
    ).rows.items():
        exchanges = collect_exchanges(df)
        assert all(
            count <= 5 * waiting // 4
            for _, columns, count in exchanges
            if columns & {"row_idx", "cells"}
        )
        assert not any(
            "header" in columns
            for node_name, columns, _ in exchanges
            if node_name == "BroadcastExchange"
        )
        assert any("cells" in columns for _, columns, _ in exchanges) == (
            waiting == 120
        ), loader.name


def test_landing_file_content_is_not_shuffled(spread_out, tmp_path):
    (tmp_path / "khan.csv").write_text("student\nAna\n")
    uploads = read_landing_folder(spread_out, str(tmp_path))
    file_results_df = load_uploads(
        uploads, Warehouse.in_scratch(spread_out), RUN_TIME, dry_run=True
    ).files
    exchanges = collect_exchanges(file_results_df)
    assert exchanges and not any("content" in columns for _, columns, _ in exchanges)


def test_scan_csv_shuffles_only_duplicate_uploads(spark, frugal):
    folder = data_dir("sf0.001")
    duplicate_counts = collect_sorted(
        Dataset(spark, folder)
        .uploads.groupBy("source_file")
        .count()
        .filter("count > 1"),
        "count",
    )
    shuffled_counts = [
        count
        for _, columns, count in collect_exchanges(ingestion.scan_csv(frugal, folder))
        if "first" in columns
    ]
    assert sum(shuffled_counts) <= sum(count for (count,) in duplicate_counts)
    assert collect_sorted(ingestion.scan_csv(frugal, folder)) == collect_sorted(
        ingestion.scan_csv(spark, folder)
    )


def test_dedup_registrations_uses_two_shuffles_without_skew(spread_out):
    assert (
        len(
            collect_exchanges(
                cleaning.dedup_registrations(spread_out, data_dir("sf0.01"))
            )
        )
        == 2
    )
