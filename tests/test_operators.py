"""Test the generic operators against brute-force reference implementations on skewed data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from operator import add
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators import dedup, joins, merge, ranking, sizes
from rollbook.operators.components import with_component
from rollbook.operators.near_text import (
    SEGMENT_LENGTH,
    find_fuzzy_edges,
    find_fuzzy_pairs,
)
from rollbook.sources.tables import Table
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def skewed(spread_out):
    rng = Random(1)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    values = [1.0] * 5 + [None, None, 0.0, -0.0, 2.5, 7.0]
    rows = [(i, rng.choice(keys), rng.choice(values)) for i in range(600)]
    return make_df(spread_out, "id BIGINT, key STRING, value DOUBLE", rows).repartition(
        8, "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spread_out, skewed, how):
    lookup_df = make_df(
        spread_out,
        "key STRING, extra INT",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)],
    )
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how, rows_per_task=40)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_salts_only_hot_keys(skewed):
    key_counts_df = skewed.groupBy("key").count()
    joined_df = joins.salted_join(skewed, key_counts_df, ["key"], rows_per_task=70)
    partitions_per_key = Counter(
        key
        for key, _ in set(
            collect_sorted(joined_df.select("key", F.spark_partition_id()))
        )
    )
    assert {key: count > 1 for key, count in partitions_per_key.items()} == {
        key: row_count > 70 for key, row_count in collect_sorted(key_counts_df.dropna())
    }


@pytest.mark.parametrize(
    ("partitions", "detail"), [(1, "id"), (16, "0")], ids=["one split", "all copies"]
)
def test_salted_join_distributes_hot_key_regardless_of_input_layout(
    spread_out, partitions, detail
):
    df = spread_out.range(2000, numPartitions=partitions).selectExpr(
        "id div 2000 AS key", detail
    )
    joined_df = joins.salted_join(
        df, spread_out.range(5).toDF("key"), ["key"], rows_per_task=50
    )
    partition_sizes = Counter(collect_sorted(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) <= 1000


def test_fits_broadcast_accepts_only_small_dataframes(spark):
    assert sizes.fits_broadcast(spark.range(10))
    assert not sizes.fits_broadcast(spark.range(10**9))


def test_rank_matches_window_function_when_ties_span_partitions(skewed):
    expected = F.rank().over(
        Window.partitionBy("key").orderBy(F.desc_nulls_last("value"))
    )
    assert collect_sorted(
        ranking.with_rank(skewed, ["key"], "value", "rank")
    ) == collect_sorted(skewed.select("*", expected))


def test_rank_distributes_fully_tied_group_across_all_partitions(spread_out):
    df = spread_out.range(4000).selectExpr("id", "'hot' AS key", "1.0D AS value")
    ranked_df = ranking.with_rank(df, ["key"], "value", "rank")
    partition_sizes = Counter(
        collect_sorted(ranked_df.select("rank", F.spark_partition_id()))
    )
    assert {rank for rank, _ in partition_sizes} == {1}
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 1500


def test_row_number_and_group_size_match_window_functions(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window.orderBy("value", "id")),
        F.count("*").over(window),
    )
    assert collect_sorted(
        ranking.with_row_number(skewed, ["key"], ["value", "id"], "n", "size")
    ) == collect_sorted(expected_df)


def test_running_min_matches_window_function(skewed):
    value = F.when(F.col("value") > 1, 1000 - F.col("id") % 397)
    expected_df = skewed.select(
        "*", F.min(value).over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted(
        ranking.with_running_min(skewed, ["key"], ["id"], value, "least")
    ) == collect_sorted(expected_df)


def test_position_numbers_all_rows_without_gaps(skewed):
    numbered_df = ranking.with_position(skewed, [F.desc("id")], "position")
    assert collect_sorted(numbered_df, "id", "position") == [
        (i, 600 - i) for i in range(600)
    ]
    assert ranking.with_position(skewed.limit(0), ["id"], "position").isEmpty()


def test_flag_first_marks_first_row_across_blocks(skewed):
    expected = F.col("id") == F.min("id").over(Window.partitionBy("key", "value"))
    flagged_df = dedup.flag_first(
        skewed, ["key", "value"], "id", "is_first", block_size=7
    )
    assert collect_sorted(flagged_df) == collect_sorted(skewed.select("*", expected))


def test_deduplicate_by_max_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key STRING, at INT, note STRING",
        [("a", 1, "x"), ("a", 2, None), (None, None, "y")],
    )
    deduplicated_df = dedup.deduplicate_by_max(df, ["key"], ["at"], count_as="rows")
    assert collect_sorted(deduplicated_df) == [(None, None, "y", 1), ("a", 2, None, 2)]


def run_upsert(warehouse, target_df, changes_df):
    table = Table("tests", "merged", target_df.schema.toDDL(), key=("key",))
    warehouse.append(table, target_df)
    warehouse.upsert(table, changes_df)
    return warehouse.read(table)


def test_upsert_overwrites_with_null_and_keeps_unmatched_rows(spark, warehouse):
    ddl = "key STRING, name STRING, since INT"
    target_df = make_df(
        spark, ddl, [("a", "old", 1), ("b", "kept", 1), ("d", "old", None)]
    )
    source_df = make_df(spark, ddl, [("a", None, 2), ("c", "new", 2), ("d", "new", 2)])
    changes_df = merge.get_rows_to_upsert(
        target_df, source_df, ["key"], {"since": merge.keep_stored}
    )
    merged_df = run_upsert(warehouse, target_df, changes_df)
    assert collect_sorted(merged_df) == [
        ("a", None, 1),
        ("b", "kept", 1),
        ("c", "new", 2),
        ("d", "new", None),
    ]


def test_upsert_key_matching_is_null_safe(spark, warehouse):
    target_df = make_df(
        spark, "key STRING, name STRING", [(None, "old"), ("a", "kept")]
    )
    changes_df = make_df(spark, "key STRING, name STRING", [(None, "new")])
    assert collect_sorted(run_upsert(warehouse, target_df, changes_df)) == [
        (None, "new"),
        ("a", "kept"),
    ]


def test_upsert_skips_unchanged_rows_when_all_columns_have_merge_rules(spark):
    target_df = make_df(
        spark, "key STRING, since INT", [("a", 1), ("b", 5), ("c", None)]
    )
    source_df = make_df(
        spark, "key STRING, since INT", [("a", 2), ("b", 2), ("c", None), ("d", None)]
    )
    assert collect_sorted(
        merge.get_rows_to_upsert(target_df, source_df, ["key"], {"since": F.least})
    ) == [("b", 2), ("d", None)]


def test_small_source_prunes_large_target_before_merge(spark):
    target_df = spark.range(5_000_000).withColumn("since", F.lit(1))
    source_df = make_df(spark, "id BIGINT, since INT", [(7, 2), (-1, 2)])
    assert collect_sorted(merge.prune_target(target_df, source_df, ["id"])) == [(7, 1)]
    assert collect_sorted(merge.get_rows_to_insert(target_df, source_df, ["id"])) == [
        (-1, 2)
    ]
    assert collect_sorted(
        merge.get_rows_to_upsert(target_df, source_df, ["id"], {"since": F.least})
    ) == [(-1, 2)]
    assert collect_sorted(
        merge.get_rows_to_upsert(target_df, source_df, ["id"], {"since": add})
    ) == [(-1, 2), (7, 3)]


def test_new_dimension_member_ids_start_after_max_id(spark):
    dimension_df = make_df(spark, "id BIGINT, name STRING", [(7, "M")])
    names_df = make_df(
        spark, "name STRING", [("b",), ("🙂",), ("A",), ("M",), ("b",), ("ｚ",)]
    )
    new_members_df = merge.get_new_dimension_members(
        dimension_df, names_df, "name", "id"
    )
    assert collect_sorted(new_members_df) == [
        (8, "A"),
        (9, "b"),
        (10, "ｚ"),
        (11, "🙂"),
    ]


def _find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    rng, nodes = Random(2), range(500)
    edges = [(node, node + 1) for node in range(200)] + [
        (250, node) for node in range(250, 400)
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    nodes_df = make_df(spark, "node INT", [(node,) for node in nodes])
    node_labels = collect_sorted(
        with_component(
            nodes_df, "node", make_df(spark, "x INT, y INT", edges * 2), "label"
        )
    )
    assert _find_connected_components(nodes, node_labels) == _find_connected_components(
        nodes, edges
    )
    assert len({label for _, label in node_labels}) == len(
        _find_connected_components(nodes, edges)
    )


def _is_within_one_edit(a: str, b: str) -> bool:
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] in (b, b[1:]) or a == b[1:]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return all short strings over a small alphabet, plus long strings edited at or near segment boundaries."""
    words = {
        "".join(letters)
        for size in range(4)
        for letters in product("aé🙂", repeat=size)
    }
    for length in (
        SEGMENT_LENGTH - 1,
        SEGMENT_LENGTH,
        SEGMENT_LENGTH + 1,
        2 * SEGMENT_LENGTH,
        2 * SEGMENT_LENGTH + 5,
    ):
        base = "".join(Random(length).choices("abé", k=length))
        for pos in (
            0,
            SEGMENT_LENGTH - 2,
            SEGMENT_LENGTH - 1,
            SEGMENT_LENGTH,
            SEGMENT_LENGTH + 1,
            length - 1,
            length,
        ):
            words |= {base, base[:pos] + base[pos + 1 :], base[:pos] + "x" + base[pos:]}
            words |= {
                base[:pos] + "x" + base[pos + 1 :],
                base[:pos] + "xy" + base[pos + 2 :],
            }
    return sorted(words)


def test_fuzzy_pairs_are_exactly_those_within_one_edit(spark, texts):
    df = make_df(spark, "a INT, text STRING", enumerate(texts))
    pairs = product(enumerate(texts), repeat=2)
    expected = [
        (a, b)
        for (a, text_a), (b, text_b) in pairs
        if _is_within_one_edit(text_a, text_b)
    ]
    assert collect_sorted(find_fuzzy_pairs(df, df.toDF("b", "text"))) == expected


def test_fuzzy_edges_produce_same_components_as_pairwise_comparison(spark, texts):
    pairs = combinations(enumerate(texts), 2)
    expected = [
        (a, b)
        for (a, text_a), (b, text_b) in pairs
        if _is_within_one_edit(text_a, text_b)
    ]
    edges = collect_sorted(
        find_fuzzy_edges(make_df(spark, "id INT, text STRING", enumerate(texts)))
    )
    assert _find_connected_components(
        range(len(texts)), edges
    ) == _find_connected_components(range(len(texts)), expected)


def test_fuzzy_edge_count_is_linear_for_dense_clusters(spark):
    variants = [(i, f"school {chr(0x4E00 + i)}") for i in range(300)]
    assert (
        find_fuzzy_edges(make_df(spark, "id INT, text STRING", variants)).count() == 299
    )
