"""Verify that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, data_dir

_AREAS = (
    "ingestion",
    "cleaning",
    "star",
    "reports",
    "audit",
    "marketing",
    "streams",
    "matching",
)


def _find_jobs_with_sql() -> dict:
    jobs = {}
    for area in _AREAS:
        queries = vars(import_module(f"rollbook.plans.{area}_sql"))
        for name, job in vars(import_module(f"rollbook.plans.{area}")).items():
            if (
                "data_dir" in getattr(job, "__annotations__", ())
                and name.upper() in queries
            ):
                jobs[name] = (job, queries[name.upper()])
    return jobs


JOBS = _find_jobs_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_out, awkward_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle on small data."""
    inputs = {
        "sample": (spark, data_dir("sf0.01")),
        "awkward": (spread_out, awkward_dir),
    }

    def compare(name: str, dataset: str) -> None:
        (job, query), (session, folder) = JOBS[name], inputs[dataset]
        assert_matches_sql(job(session, folder), query, folder)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_job_matches_reference_sql(
    request, comparisons: dict[str, Future], name, dataset
):
    comparisons[request.node.name].result()
