"""Test validation and deduplication output that the SQL comparison tests do not cover."""

from __future__ import annotations

import pytest

from rollbook.plans import cleaning
from rollbook.silver import duplicates, strict_checks
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import SCORES
from tests.support import make_exports, collect_sorted, utc


def test_row_failing_multiple_checks_is_quarantined_once(spark, warehouse):
    header = ["Name", "Cohort", "Quiz score", "Learning Minutes"]
    exports = make_exports(
        spark,
        {"scores/a.csv": [header, ["Ana", "Both", "5"], ["", "Both", "6d", "1,200"]]},
    )
    checked = strict_checks.check_scores(exports)
    output_tables = strict_checks.CHECKED_SCORES
    failures_df = strict_checks.store_checked(
        checked, output_tables, warehouse, utc("2026-07-01")
    )

    assert collect_sorted(failures_df, "check_name", "raw_value") == [
        ("identifier", None),
        ("quiz_score", "6d"),
    ]
    assert collect_sorted(
        warehouse.read(output_tables.passing), "row_idx", "quiz_score"
    ) == [(0, 5.0)]
    [(minutes, raw_row)] = collect_sorted(
        warehouse.read(output_tables.quarantine), "learning_minutes", "raw_row"
    )
    assert minutes == 1200.0 and '"learning_minutes":"1,200"' in raw_row


@pytest.mark.parametrize("policy", ["first", "latest"])
def test_dedup_policy_keeps_flagged_submission_per_learner(spark, awkward_dir, policy):
    flagged_df = cleaning.dedup_registrations(spark, awkward_dir)
    deduplicated_rows = collect_sorted(
        cleaning.dedup_registrations(spark, awkward_dir, policy)
    )
    assert deduplicated_rows == collect_sorted(flagged_df.filter(f"is_{policy}"))
    assert len(deduplicated_rows) == flagged_df.select("learner_id").distinct().count()


def test_rejects_unknown_dedup_policy(spark, awkward_dir):
    with pytest.raises(ValueError, match="policy"):
        cleaning.dedup_registrations(spark, awkward_dir, "newest")


def test_rewrite_deduplicated_is_idempotent(spark, warehouse, awkward_dir):
    warehouse.take_over({SCORES: Dataset(spark, awkward_dir).scores})

    def deduplicate():
        counts_df = duplicates.rewrite_deduplicated(
            {SCORES: warehouse.read(SCORES)}, warehouse
        )
        return counts_df.filter("rows_after < rows_before").count()

    assert deduplicate() > 0
    assert deduplicate() == 0
