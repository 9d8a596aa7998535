"""Test that jobs with a SQL equivalent match it, on either all columns or the leading ones."""

from __future__ import annotations

import pytest

from rollbook.llm import queries, queries_sql
from tests.support import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    ("job", "statement", "columns"),
    [
        (queries.near_duplicates, "NEAR_DUPLICATES", 4),
        (queries.nearest_vectors, "NEAREST_VECTORS", 4),
        (queries.quality_verdicts, "QUALITY_MEASUREMENTS", 7),
        (queries.archived_pages, "ARCHIVED_PAYLOADS", 5),
    ],
)
def test_job_matches_reference_sql(spark, job, statement, columns):
    result = job(spark, data_dir("sf0.01"))
    assert_matches_sql(
        result.select(result.columns[:columns]),
        getattr(queries_sql, statement),
        data_dir("sf0.01"),
    )
