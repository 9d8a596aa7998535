"""Tests for incremental star schema refreshes and failure recovery."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as parquet
import pytest

from rollbook.gold import dimensions, facts, scoring, star
from rollbook.plans import star as plans
from rollbook.reports.operations import count_table_changes
from rollbook.sources import tables
from rollbook.sources.dataset import Dataset
from tests.support import make_df, collect_sorted, utc


@pytest.fixture(scope="module")
def registrations(spark, awkward_dir):
    return Dataset(spark, awkward_dir).registrations


def fail(*_arguments):
    raise OSError("storage is down")


def assert_school_names_match_registrations(warehouse, registrations):
    builders = {
        tables.DIM_DATE: dimensions.calendar,
        tables.DIM_COHORT: dimensions.cohorts,
        tables.DIM_LEARNER: dimensions.learners,
        tables.BRIDGE: dimensions.enrollments,
    }
    for table, build_expected in builders.items():
        assert collect_sorted(warehouse.read(table)) == collect_sorted(
            build_expected(registrations)
        ), table.name
    ids, names = zip(*collect_sorted(warehouse.read(tables.DIM_INSTITUTION)))
    assert ids == tuple(range(1, len(ids) + 1))
    assert sorted(zip(names)) == collect_sorted(
        dimensions.extract_school_names(registrations).distinct()
    )


def test_backfill_stops_on_merge_failure_and_completes_on_rerun(
    warehouse, registrations, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(star, "merge_institutions", fail)
        star.backfill(registrations, warehouse)
    assert not warehouse.read(tables.DIM_COHORT).isEmpty()
    assert (
        warehouse.read(tables.DIM_LEARNER).isEmpty()
        and warehouse.read(tables.BRIDGE).isEmpty()
    )

    star.backfill(registrations, warehouse)
    assert_school_names_match_registrations(warehouse, registrations)


def test_incremental_refresh_matches_full_build_after_partial_failure(
    warehouse, registrations, monkeypatch
):
    star.refresh(registrations, warehouse, until=utc("2025-07-01"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(star, "merge_enrollments", fail)
        star.refresh(registrations, warehouse, until=utc("2026-01-01"))
    assert collect_sorted(warehouse.read(star.REFRESHES), "loaded_until") == [
        (utc("2025-07-01"),)
    ]

    star.refresh(registrations, warehouse)
    assert star.refresh(registrations, warehouse).changes().isEmpty()
    assert_school_names_match_registrations(warehouse, registrations)


def test_refresh_includes_new_and_late_arriving_loads(spark, warehouse, monkeypatch):
    merge_days = []
    original_merge = star.merge_learners
    monkeypatch.setattr(
        star,
        "merge_learners",
        lambda *args: merge_days.append(day) or original_merge(*args),
    )
    for day, learners in (
        ("07-01", "a"),
        ("07-01", "ab"),
        ("08-01", "bc"),
        ("06-01", "d"),
    ):
        defaults = {
            "registration_id": "1",
            "program_selection": "Other",
            "cohort_name": "2025-05",
            "source_file": "f",
        }
        rows = [
            {**defaults, "learner_id": learner_id, "ingestion_time": utc(f"2026-{day}")}
            for learner_id in learners
        ]
        warehouse.append(
            tables.REGISTRATIONS, make_df(spark, tables.REGISTRATIONS.ddl, rows)
        )
        star.refresh_stored(warehouse)
    assert merge_days == ["07-01", "07-01", "06-01"]
    counts = collect_sorted(
        warehouse.read(tables.DIM_LEARNER), "learner_id", "registration_count"
    )
    assert (
        counts == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]
        and warehouse.read(tables.BRIDGE).count() == 4
    )


def test_table_changes_include_updated_deleted_and_duplicated_rows(spark):
    def make_tables(*rows):
        return {
            "some": make_df(spark, "a STRING, b STRING", rows),
            "empty": make_df(spark, "a INT", []),
        }

    before = make_tables(("same", "x"), ("x", None), ("lost", "x"), ("doubled", "x"))
    after = make_tables(("same", "x"), (None, "x"), ("doubled", "x"), ("doubled", "x"))
    assert collect_sorted(count_table_changes(before, after)) == [
        ("empty", 0, 0),
        ("some", 4, 4),
    ]


def test_date_dimension_is_empty_without_loads_since_start_date(spark):
    for rows in ([], [(utc("2019-12-31 23:59"),)]):
        assert dimensions.calendar(
            make_df(spark, "ingestion_time TIMESTAMP", rows)
        ).isEmpty()


def test_facts_are_partitioned_by_cohort_and_sorted_by_learner(
    spark, warehouse, awkward_dir
):
    scores_df = plans.fact_scores(spark, awkward_dir, warehouse.root)
    files = list(Path(warehouse.location(facts.FACT_SCORES)).rglob("*.parquet"))
    expected_partitions = {
        f"cohort_id={cohort_id}"
        for (cohort_id,) in collect_sorted(scores_df, "cohort_id")
    }
    assert {file.parent.name for file in files} == expected_partitions
    for file in files:
        learner_ids = (
            parquet.ParquetFile(file).read(["learner_id"]).column(0).to_pylist()
        )
        assert learner_ids == sorted(learner_ids)


def test_ranks_match_across_versions_when_minutes_weight_is_zero(spark, awkward_dir):
    comparison_df = plans.compare_score_versions(spark, awkward_dir, minutes_weight=0.0)
    assert set(collect_sorted(comparison_df, "rank_changes", "max_rank_shift")) == {
        (0, 0)
    }


def test_v2_scores_leave_v1_view_unchanged(spark, awkward_dir):
    v1_rows = collect_sorted(plans.scores_v1(spark, awkward_dir))
    plans.compare_score_versions(spark, awkward_dir)
    assert (
        collect_sorted(spark.table("v_scores_v1"))
        == v1_rows
        != collect_sorted(spark.table("v_scores_v2"))
    )


def test_engagement_score_weights_only_non_null_components(spark):
    counters = {
        "skills_worked_on": 10,
        "skills_leveled_up": 2,
        "proficient": 3,
        "mastered": 3,
    }
    row = {
        "cohort_id": "2025-05",
        "provider_id": "any",
        "total_learning_minutes": 0,
        **counters,
    }
    weights = {"completion": 3.0, "improvement": 1.0, "efficiency": 100.0}
    scored_df = scoring.engagement_scores(
        make_df(spark, facts.FACT_ENGAGEMENT.ddl, [row]), weights
    )
    assert collect_sorted(scored_df, "efficiency", "engagement_score") == [
        (None, pytest.approx(0.5))
    ]
