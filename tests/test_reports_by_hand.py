"""Test report output and invariants against hand-computed results for a small synthetic dataset."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from rollbook.marketing.load import METRICS
from rollbook.plans import audit, marketing, reports
from rollbook.sources.tables import (
    ACTIVITY,
    FEEDBACK,
    IDENTITY_MAP,
    REGISTRATIONS,
    RUN_LOG,
    SCORES,
)
from tests.support import assert_same_rows, sha256, collect_sorted, utc, write_dataset

MAY, JULY = "2025-05", "2025-07"
ONE, TWO, THREE = (utc(f"2025-08-0{day}") for day in (1, 2, 3))
ANA, BO, CY = (sha256(f"{name}@x.example") for name in ("ana", "bo", "cy"))
REPORT_DATE = date(2026, 1, 5)


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [
        {"ingestion_time": ONE, **defaults, **dict(zip(columns.split(), row))}
        for row in values
    ]


SEED_TABLES = {
    IDENTITY_MAP: [
        (ANA, "ana@x.example", "Ana Ro"),
        (BO, "bo@x.example", "Bo Li"),
        ("typo", "Bo@x.example", ""),
    ],
    REGISTRATIONS: rows(
        """learner_id cohort_name program_selection start_time highschool_name grade where_heard_category
        gpa_4_scale linkedin_follow telegram_username""",
        (
            ANA,
            MAY,
            "Law_Basics",
            utc("2025-04-08"),
            "North",
            "Grade 11",
            "social_media",
            3.0,
            "Yes",
            "ana ro",
        ),
        (
            ANA,
            MAY,
            "Law_Basics",
            utc("2025-04-10"),
            " ",
            "11th",
            None,
            9.0,
            " no",
            "@ana",
        ),
        (ANA, JULY, "SE_Basics", utc("2025-06-01"), " South", "12", None, 4.0, "maybe"),
        (BO, MAY, "Law_Basics", utc("2025-04-05"), "South", "110", None, 2.0, "YES"),
        (CY, MAY, "Law_Basics", utc("2025-04-11"), "North"),
    ),
    SCORES: rows(
        "learner_identifier field quiz_pct ka_score",
        ("ANA@x.example", "Law", 80.0, 200.0),
        ("Bo Li", "Law", 60.0, 100.0),
        ("bo li", "SE", 20.0, 50.0),
        source_file=f"scores/{MAY}/a.csv",
    ),
    ACTIVITY: rows(
        "learner_identifier total_learning_minutes",
        ("Ana Ro", 30),
        ("Bo Li", 0),
        provider_id="any",
        source_file=f"scores/{MAY}/khan.csv",
    ),
    FEEDBACK: rows(
        "source_file feedback_id learner_identifier rating rating2 sentiment_label feedback_text",
        (
            f"feedback/{MAY}/a.csv",
            "1",
            "Bo Li",
            "Good",
            "5",
            " positive",
            "write to a@b or c@d",
        ),
        (f"feedback/{MAY}/a.csv", "2", "anonymous", " GOOD", " ", "Positive", "@ noon"),
        (f"feedback/{MAY}/a.csv", "3", None, "4", None, "NEGATIVE"),
        (f"feedback/{JULY}/a.csv", "1", " ", None, None, "unsure"),
        feedback_type="expert",
    ),
    RUN_LOG: [
        ("a1", "a", "SUCCESS", 1, 0, None, ONE),
        ("a2", "a", "FAILED", None, None, " timeout: 5:00", TWO),
        ("b1", "b", "FAILED", 0, 0, ":", ONE),
        ("b2", "b", "PARTIAL", 1, 1, None, TWO),
        ("b3", "b", "SUCCESS", 2, 0, None, THREE),
        ("b4", "b", "FAILED", 0, 0, "late", THREE),
    ],
    METRICS: rows(
        "metric_date metric_value ingestion_time",
        *((date(2025, 4, 1) + timedelta(day), 10, ONE) for day in range(7)),
        (date(2025, 4, 8), 99, ONE),
        (date(2025, 4, 8), 25, TWO),
        (date(2025, 5, 1), 20, ONE),
        account_id=7,
        channel="Web",
        metric="requests",
    ),
}

SHEETS = {
    "cohort/totals.csv": [
        ["cohort", "Training Type", "Total Registrations", "Total Enrolled"],
        ["May", "law", "1,000", "100"],
        [" MAY", "Law", "1000", "400"],
        ["May", "SE", "0", "500"],
        ["May", "Medicine", "many", "5"],
    ],
    "linkedin/7/2026-01-12/a.csv": [
        ["Date", "Clicks (total)", "New!"],
        ["1/4/2026", "5", "x"],
        ["soon", "1", "1"],
    ],
    "linkedin/7/2026-01-05/a.csv": [
        ["Date", "Clicks (total)", "New!"],
        ["1/4/2026", "9", "2.5%"],
    ],
    "youtube/7/2026-01-05/a.csv": [
        ["Search Term", "Views"],
        ["law - basics", "< 15"],
        [" ", "lots"],
    ],
    "youtube/7/2026-01-05/b.csv": [
        ["Platform & Device", "Views (%)"],
        ["Web - Mobile - Phone", "1,430 (12.5%)"],
    ],
}

EXPECTED = {
    reports.learner_funnel: [
        (MAY, 4, 3, 1, 2, 1, 1, 2 / 3),
        (JULY, 2, 1, 0, 0, 0, 0, 0.0),
    ],
    reports.cohort_retention: [(MAY, MAY, 3, 0, 1.0), (MAY, JULY, 1, 1, 1 / 3)],
    reports.cohort_conversion: [
        ("MAY", "LAW", 2000, 500, 0.25, 0.5),
        ("MAY", "SE", 0, 500, None, 0.5),
    ],
    reports.institution_performance: [
        ("South", 2, 2, 2, (90 + 55 + 60) / 3),
        ("North", 1, 0, 0, None),
    ],
    reports.expert_ratings: [
        (MAY, "rating", "good", 2, 2 / 3),
        (MAY, "rating", "4", 1, 1 / 3),
        (MAY, "rating2", "5", 1, 1.0),
    ],
    reports.sentiment_trend: [
        (MAY, 99, "expert", 3, 2, 0, 1, 1 / 3, None),
        (JULY, 99, "expert", 1, 0, 0, 0, None, 1 / 3),
    ],
    audit.last_run: [
        ("a", "a2", "FAILED", None, None, " timeout: 5:00", TWO),
        ("b", "b3", "SUCCESS", 2, 0, None, THREE),
    ],
    audit.failed_runs: [
        ("a2", "a", " timeout: 5:00", TWO, "timeout", None),
        ("b1", "b", ":", ONE, None, TWO),
        ("b4", "b", "late", THREE, "late", None),
    ],
    audit.reconcile_rows_per_file: [
        ("a", 0, 0, 1, 1, 0, "mismatch"),
        ("b", 0, 1, 2, 3, 1, "mismatch"),
        (f"scores/{MAY}/a.csv", 3, 0, 0, 0, 0, "unlogged"),
        (f"scores/{MAY}/khan.csv", 2, 0, 0, 0, 0, "unlogged"),
        (f"feedback/{MAY}/a.csv", 3, 0, 0, 0, 0, "unlogged"),
        (f"feedback/{JULY}/a.csv", 1, 0, 0, 0, 0, "unlogged"),
    ],
    audit.identity_integrity: [
        (BO, "shared_email", 1),
        (CY, "missing_from_map", 1),
        *(
            ("typo", finding, 0)
            for finding in (
                "not_canonical",
                "hash_mismatch",
                "shared_email",
                "never_registered",
            )
        ),
    ],
    audit.personal_data_audit: [
        ("registrations", "telegram_username", 2, 0, 0, 1),
        ("registrations", "highschool_name", 4, 0, 0, 0),
        ("scores_raw", "learner_identifier", 3, 1, 1, 2),
        ("ka_activity", "learner_identifier", 2, 0, 0, 2),
        ("feedback", "learner_identifier", 2, 0, 0, 1),
        ("feedback", "feedback_text", 2, 1, 0, 0),
        ("rejects", "raw_row", 1, 1, 0, 0),
    ],
    marketing.marketing_conversion: [
        (MAY, "Web", 75, 3, 1, 40.0),
        *((MAY, channel, 0, 3, 1, None) for channel in ("YouTube", "LinkedIn")),
        *((JULY, channel, 0, 1, 0, None) for channel in ("YouTube", "LinkedIn", "Web")),
    ],
    marketing.marketing_spikes: [("Web", date(2025, 4, 8), 25, 10.0, 1, 1)],
    marketing.linkedin_daily: [
        (7, date(2026, 1, 4), "clicks_total", 5.0, "linkedin/7/2026-01-12/a.csv"),
        (7, date(2026, 1, 4), "new", 2.5, "linkedin/7/2026-01-05/a.csv"),
    ],
    marketing.youtube_breakdowns: [
        (
            "youtube/7/2026-01-05/a.csv",
            0,
            7,
            REPORT_DATE,
            "search",
            "law - basics",
            None,
            15,
            True,
            None,
        ),
        (
            "youtube/7/2026-01-05/a.csv",
            1,
            7,
            REPORT_DATE,
            "search",
            None,
            None,
            None,
            False,
            None,
        ),
        (
            "youtube/7/2026-01-05/b.csv",
            0,
            7,
            REPORT_DATE,
            "device",
            "Web - Mobile",
            "Phone",
            1430,
            False,
            12.5,
        ),
    ],
}

# These audits count stored rows, including duplicates.
ROW_COUNT_AUDITS = (
    audit.reconcile_rows_per_file,
    audit.identity_integrity,
    audit.personal_data_audit,
)
REJECTS = [("b", "scores", TWO, "duplicate", '{"Email":"a@b"}')]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("once"), SEED_TABLES, SHEETS, REJECTS)


@pytest.fixture(scope="module")
def loaded_twice(spark, tmp_path_factory) -> str:
    duplicated = {
        table: records[::-1] * (1 if table.key else 2)
        for table, records in SEED_TABLES.items()
    }
    return write_dataset(
        tmp_path_factory.mktemp("twice"),
        duplicated,
        dict(reversed(SHEETS.items())),
        REJECTS * 2,
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_returns_expected_rows(spark, folder, job):
    assert_same_rows(collect_sorted(job(spark, folder)), EXPECTED[job])


@pytest.mark.parametrize(
    "job", [job for job in EXPECTED if job not in ROW_COUNT_AUDITS]
)
def test_report_is_invariant_to_duplicates_and_row_order(spark, loaded_twice, job):
    assert_same_rows(collect_sorted(job(spark, loaded_twice)), EXPECTED[job])


def test_duplicate_rows_double_audit_counts(spark, loaded_twice):
    for job in (audit.identity_integrity, audit.personal_data_audit):
        expected = [
            tuple(2 * value if isinstance(value, int) else value for value in row)
            for row in EXPECTED[job]
        ]
        assert_same_rows(collect_sorted(job(spark, loaded_twice)), expected)


def test_file_reconciles_when_distinct_loads_sum_to_stored_row_count(spark, tmp_path):
    loads = [("1", "once"), ("1", "once"), ("1", "twice"), ("2", "twice")]
    run_log = [
        *((run_id, path, "SUCCESS", 1, None) for run_id, path in loads),
        ("1", "broken", "FAILED", 5, 5),
    ]
    stored_rows = rows("source_file", ("once",), ("twice",), ("twice",))
    folder = write_dataset(
        tmp_path,
        {RUN_LOG: run_log, SCORES: stored_rows},
        rejects=[("broken", "scores", ONE, "parse_error")],
    )
    verdicts = dict(
        collect_sorted(
            audit.reconcile_rows_per_file(spark, folder), "source_file", "verdict"
        )
    )
    assert verdicts == {"once": "ok", "twice": "reloaded", "broken": "not_loaded"}


def test_demographics_submissions_sum_to_total_in_every_grouping_set(spark, folder):
    metrics_by_group = {
        row[:3]: row[3:]
        for row in collect_sorted(reports.registration_demographics(spark, folder))
    }
    assert metrics_by_group[None, None, None] == (5, 3, 3.0, pytest.approx(2 / 3))
    assert metrics_by_group[MAY, "11", None] == (2, 1, 3.0, 0.5)
    assert metrics_by_group[MAY, "other", "other"] == (2, 2, 2.0, 1.0)
    assert metrics_by_group[JULY, "12", "other"] == (1, 1, 4.0, None)
    totals = {}
    for key, (submissions, *_) in metrics_by_group.items():
        grouping_set = tuple(value is None for value in key)
        totals[grouping_set] = totals.get(grouping_set, 0) + submissions
    assert list(totals.values()) == [5] * 8
