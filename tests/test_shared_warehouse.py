"""Verify that jobs that write tables can run in any order against a shared warehouse."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as parquet

from rollbook.gold import dimensions, facts, star
from rollbook.marketing import reach
from rollbook.marketing.load import FEEDS, METRICS
from rollbook.plans import (
    audit,
    cleaning,
    ingestion,
    ingestion_sql,
    marketing,
    matching,
    reports,
)
from rollbook.plans import star as star_jobs
from rollbook.session import run_concurrently
from rollbook.sources import tables
from rollbook.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    data_dir,
    collect_sorted,
    utc,
    write_dataset,
)

JOBS = (
    star_jobs.incremental_gold,
    star_jobs.exports_to_enrollment,
    ingestion.upsert_identity_map,
    ingestion.ingest_activity,
    ingestion.quarantine_rows,
    cleaning.remove_repeated_loads,
    ingestion.ingest_scores,
    cleaning.load_recovered_registrations,
    star_jobs.dim_learner,
    star_jobs.expand_both,
    star_jobs.fact_scores,
    marketing.web_traffic,
    ingestion.create_tables,
)


def assert_sound_after(jobs, warehouse: Warehouse, folder: str) -> None:
    for job in (*jobs, reports.exports_to_dashboards):
        job(warehouse.spark, folder, warehouse.root)
    read = warehouse.read

    for table in (*tables.CORE_TABLES, *(feed.table for feed in FEEDS)):
        assert (
            not table.key
            or read(table).groupBy(*table.key).count().filter("count > 1").isEmpty()
        ), table.name
    for table in tables.SILVER_TABLES:
        expected_sql = f"SELECT source_file, row_idx FROM ({ingestion_sql.NEW_SILVER_ROWS[table.name]})"
        assert_matches_sql(
            read(table).select("source_file", "row_idx").dropna(), expected_sql, folder
        )
    for table in tables.REJECTS.values():
        rejected_keys = collect_sorted(
            read(table).dropna(subset="row_idx"), "source_file", "row_idx"
        )
        assert len(rejected_keys) == len(set(rejected_keys)), table.name

    registrations_df, scores_df, identity_df = map(
        read, (tables.REGISTRATIONS, tables.SCORES, tables.IDENTITY_MAP)
    )
    enrollments_df = dimensions.enrollments(registrations_df).unionByName(
        facts.build_score_enrollments(scores_df, identity_df)
    )
    rebuilt_tables = {
        tables.DIM_LEARNER: dimensions.learners(registrations_df),
        tables.DIM_COHORT: dimensions.cohorts(registrations_df),
        tables.BRIDGE: star.deduplicate_enrollments(enrollments_df),
        facts.FACT_SCORES: facts.build_score_facts(scores_df, identity_df),
        reach.FACT_REACH: reach.build_reach_facts(read(METRICS)),
    }
    for table, expected_df in rebuilt_tables.items():
        actual_df = warehouse.spark.read.schema(table.schema).parquet(
            warehouse.location(table)
        )
        assert collect_sorted(actual_df, *table.columns) == collect_sorted(
            expected_df, *table.columns
        ), table.name


def test_warehouse_is_consistent_and_matches_full_rebuild_in_either_job_order(
    spark, tmp_path
):
    job_orders = {"forwards": JOBS, "backwards": JOBS[::-1]}
    run_concurrently(
        spark,
        (
            partial(
                assert_sound_after,
                jobs,
                Warehouse(spark, str(tmp_path / name)),
                data_dir("sf0.001"),
            )
            for name, jobs in job_orders.items()
        ),
    )


def test_identity_map_pii_is_not_staged_in_shared_scratch_dir(spread_out, tmp_path):
    # Synthetic learner whose name is misspelt in the scores table.
    learner = (
        "id",
        "zuleika@school.example",
        "Zuleika Quill",
        utc("2025-01-01"),
        utc("2025-01-01"),
    )
    folder = write_dataset(
        tmp_path, {tables.IDENTITY_MAP: [learner], tables.SCORES: [("Zulika Quill",)]}
    )
    scratch_dir = Path(spread_out.conf.get("spark.checkpoint.dir"))
    existing_files = set(scratch_dir.glob("*/stage-*/*.parquet"))

    assert collect_sorted(matching.fuzzy_match_learners(spread_out, folder)) == [
        ("zulika quill", "id", 1)
    ]
    assert audit.identity_integrity(spread_out, folder).count() == 2
    new_files = set(scratch_dir.glob("*/stage-*/*.parquet")) - existing_files
    assert new_files and not any(
        "zuleika" in str(parquet.read_table(file).to_pylist()).lower()
        for file in new_files
    )
