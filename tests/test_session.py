"""Test session defaults, scratch storage and concurrent job execution."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from rollbook.session import materialize, run_concurrently, scratch_path


def test_defaults_do_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert {
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    } == {True}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(10).count())]
        )
    assert results == [10]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "stage").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
