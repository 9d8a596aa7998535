"""Verify that shuffle count and shuffle size are kept to a minimum for large tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollbook.gold import facts
from rollbook.operators import dedup, joins, ranking
from rollbook.operators.digests import pack_digests, unpack_digests
from rollbook.plans import seed_history
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import BRIDGE, IDENTITY_MAP, SILVER_TABLES
from rollbook.sources.warehouse import Warehouse
from tests.support import data_dir, make_df, sha256, collect_sorted
from tests.test_plan_shapes import collect_exchanges


def test_fact_builds_do_not_reshuffle_identity_map(spark, spread_out, monkeypatch):
    folder = data_dir("sf0.001")
    warehouse = Warehouse.in_scratch(spread_out)
    seed_history(warehouse, Dataset(spread_out, folder), IDENTITY_MAP, *SILVER_TABLES)
    exchanges_by_table = {}
    original_replace = warehouse.replace

    def replace_spy(table, df):
        exchanges_by_table[table] = collect_exchanges(df)
        return original_replace(table, df)

    monkeypatch.setattr(warehouse, "replace", replace_spy)
    facts.rebuild_facts(warehouse)

    for table in (
        facts.FACT_SCORES,
        facts.FACT_ENGAGEMENT,
        facts.FACT_FEEDBACK,
        BRIDGE,
    ):
        assert not any(
            {"folded", "learner_id"} <= columns
            for _, columns, _ in exchanges_by_table[table]
        ), table.name
    assert len(exchanges_by_table[facts.FACT_FEEDBACK]) == 1
    dataset = Dataset(spark, folder)
    assert collect_sorted(warehouse.read(facts.FACT_FEEDBACK)) == collect_sorted(
        facts.build_feedback_facts(dataset.feedback, dataset.identity_map)
    )


def test_pack_digests_halves_digest_size_and_is_lossless(spark):
    digest = sha256("a")
    texts = [
        digest,
        "0" * 64,
        digest.upper(),
        digest + "\n",
        digest[:32],
        digest[1:],
        "\0" * 32,
        "é" * 16,
        "",
        None,
    ]
    df = make_df(spark, "place INT, learner_id STRING", enumerate(texts))
    packed_df = pack_digests(df)
    assert collect_sorted(packed_df.filter(F.length("learner_id") == 32), "place") == [
        (0,),
        (1,),
    ]
    assert packed_df.select("learner_id").distinct().count() == len(texts)
    assert collect_sorted(unpack_digests(pack_digests(packed_df))) == collect_sorted(df)


@pytest.mark.parametrize(
    ("how", "distinct"), [("inner", False), ("left", False), ("left", True)]
)
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_split_join_matches_standard_join(spread_out, how, distinct, hot):
    df = spread_out.range(600).selectExpr(
        f"IF(id < 500, {hot}, nullif(id % 7, 6)) AS key", "id % 3 AS value"
    )
    lookup_df = make_df(
        spread_out, "key BIGINT, extra INT", [(0, 1), (0, 2), (1, 3), (None, 4)]
    )
    joined_df = joins.split_join(
        df,
        joins.repartition_by_key(lookup_df, ["key"]),
        ["key"],
        how,
        distinct=distinct,
        rows_per_task=40,
    )
    assert collect_sorted(joined_df) == collect_sorted(
        (df.distinct() if distinct else df).join(lookup_df, "key", how)
    )
    assert all(count <= 100 for _, _, count in collect_exchanges(joined_df))


@pytest.mark.parametrize("block_size", [10, 1000])
def test_flag_first_shuffles_payload_once(spread_out, block_size):
    df = spread_out.range(100).selectExpr(
        "id", "nullif(id % 3, 2) AS key", "uuid() AS content"
    )
    flagged_df = dedup.flag_first(df, ["key"], "id", "is_first", block_size)
    assert (
        sum("content" in columns for _, columns, _ in collect_exchanges(flagged_df))
        == 1
    )
    assert collect_sorted(flagged_df.filter("is_first"), "id") == [(0,), (1,), (2,)]


def test_rank_does_not_split_small_groups_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    ranked_df = ranking.with_rank(
        session.range(20_000).selectExpr("id % 40 AS key", "id"), ["key"], "id", "rank"
    )
    assert not any(
        "_slice" in columns for _, columns, _ in collect_exchanges(ranked_df)
    )
    assert ranked_df.filter("rank = 500 - id div 40").count() == 20_000
