"""Verify that salted joins, ranks, surrogate keys and connected components stay correct after shuffle file loss."""

from __future__ import annotations

import pytest

from rollbook.plans import (
    cleaning,
    cleaning_sql,
    ingestion,
    ingestion_sql,
    matching,
    matching_sql,
    star,
    star_sql,
)
from tests.failures import losing_shuffle_files
from tests.support import assert_matches_sql, data_dir

JOBS = {
    ingestion.ingest_scores: ingestion_sql.INGEST_SCORES,
    cleaning.dedup_registrations: cleaning_sql.DEDUP_REGISTRATIONS,
    star.dim_institution: star_sql.DIM_INSTITUTION,
    matching.cluster_institutions: matching_sql.CLUSTER_INSTITUTIONS,
}


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_file_loss_does_not_change_results(spread_out, job):
    folder = data_dir("sf0.001")
    with losing_shuffle_files(spread_out):
        assert_matches_sql(job(spread_out, folder), JOBS[job], folder)
