"""Test that jobs return the same rows when shuffle files are lost during execution."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rollbook.llm import queries
from tests.failures import losing_shuffle_files
from tests.support import assert_same_rows, data_dir, collect_sorted


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.nearest_vectors,
        queries.lattice_likelihood,
        queries.archived_pages,
        queries.toxicity_scores,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spread_out, job):
    dataset_dir = data_dir("sf0.01")
    expected = collect_sorted(job(spread_out, dataset_dir))
    with losing_shuffle_files(spread_out):
        assert_same_rows(collect_sorted(job(spread_out, dataset_dir)), expected)
