"""Test that raked sampling probabilities and the resulting sample match the target marginals."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from rollbook.llm import mixing
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    sources = rng.choices(
        ["hot", "web", "news", "small", None], [50, 25, 20, 2, 3], k=20_000
    )
    rows = [
        (
            doc_id,
            source,
            rng.choices(["en", "de"], [9 if source == "hot" else 1, 1])[0],
            rng.randint(0, 99),
        )
        for doc_id, source in enumerate(sources)
    ]
    return make_df(
        spark, "doc_id BIGINT, source STRING, lang STRING, n_tokens BIGINT", rows
    )


def compute_shares(df, column: str, value_expr: str) -> dict:
    sums = dict(collect_sorted(df.groupBy(column).agg(F.sum(F.expr(value_expr)))))
    return {level: value / sum(sums.values()) for level, value in sums.items()}


def test_expected_and_sampled_tokens_match_target_marginals(profiles):
    targets = {
        "source": {"hot": 0.3, "web": 0.3, "news": 0.4},
        "lang": {"en": 0.6, "de": 0.4},
    }
    decisions_df = mixing.with_sampling_decision(
        profiles, mixing.calibrate(profiles, targets, budget=0.4)
    )
    for column, target_shares in {
        **targets,
        "source": {**targets["source"], "small": 0, None: 0},
    }.items():
        assert compute_shares(
            decisions_df, column, "n_tokens * probability"
        ) == pytest.approx(target_shares, abs=1e-6)
        assert compute_shares(
            decisions_df, column, "n_tokens * int(sampled)"
        ) == pytest.approx(target_shares, abs=0.02)
    assert compute_shares(decisions_df, "sampled", "n_tokens")[True] == pytest.approx(
        0.4, abs=0.02
    )


def test_fully_samples_undersized_level_and_redistributes_shortfall(profiles):
    targets = {"source": {"small": 0.5, "hot": 0.25, "absent": 1.0, None: 0.25}}
    [fit] = mixing.calibrate(profiles, targets, budget=0.5)
    expected, available = (
        dict(zip(fit.levels, totals)) for totals in (fit.expected, fit.available)
    )
    assert (
        expected["small"] == pytest.approx(available["small"])
        and expected["absent"] == 0
    )
    assert expected["hot"] == pytest.approx(expected[None])
    assert sum(fit.expected) == pytest.approx(0.5 * sum(fit.available))


def test_exponent_flattens_shares_and_rare_levels_are_pooled(profiles):
    [fit] = mixing.calibrate(profiles, {"source": 0.5}, budget=0.2, min_share=0.1)
    assert fit.levels == [None, "hot", "news", "web"]
    ratios = [
        expected / available**0.5
        for expected, available in zip(fit.expected, fit.available)
    ]
    assert ratios == pytest.approx([ratios[0]] * 4)


def test_small_sources_keep_individual_shares_under_skew(spark):
    sources = ["hot"] * 500 + [f"small{i}" for i in range(1000)]
    docs_df = documents(
        spark,
        [
            (doc_id, "four words of text", "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    total_weight = 500**0.5 + 1000
    target_shares = dict.fromkeys(sources, 1 / total_weight) | {
        "hot": 500**0.5 / total_weight
    }
    assert compute_shares(
        mixing.compute_mixing_decisions(docs_df), "source", "n_tokens * probability"
    ) == pytest.approx(target_shares)
    assert compute_shares(mixing.mix(docs_df), "source", "1")["hot"] == pytest.approx(
        target_shares["hot"], abs=0.015
    )


@pytest.mark.parametrize(
    "lang",
    [0.5, {"en": 0.5, "absent": 1.0, "fr": 0.0, None: 0.5}],
    ids=["exponent", "weights"],
)
def test_distributed_calibration_matches_local(spark, lang):
    sizes = {
        "hot": 20_000,
        None: 300,
        "empty": 0,
        **{f"small{i}": 1 + i % 80 for i in range(1000)},
    }
    cells = [
        (source, language, size)
        for source, size in sizes.items()
        for language in ("en", "de", "fr", None)
    ]
    rows = [
        (doc_id, *cell) for doc_id, cell in enumerate([*cells, ("hot", "en", 5000)])
    ]
    rows = make_df(
        spark, "doc_id BIGINT, source STRING, lang STRING, n_tokens BIGINT", rows
    )
    targets = {"source": 0.5, "lang": lang}
    fits = mixing.calibrate(rows, targets, budget=0.2), mixing.calibrate(
        rows, targets, budget=0.2, local_bytes=0
    )
    assert set(fits[1][0].levels) == set(sizes)
    for local, distributed in zip(*fits):
        assert (
            distributed.levels == local.levels
            and distributed.wanted == pytest.approx(local.wanted)
        )
        assert distributed.expected == pytest.approx(local.wanted, abs=1e-3)
    local, distributed = (
        dict(
            collect_sorted(
                mixing.with_sampling_decision(rows, fit), "doc_id", "probability"
            )
        )
        for fit in fits
    )
    assert distributed == pytest.approx(local) and max(distributed.values()) == 1


def test_sample_is_unchanged_without_broadcast_joins(spark, spread_out):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, 40), rng.choice(["en", None]), rng.choice("aab"))
        for doc_id in range(200)
    ]
    broadcast_df, shuffled_df = (
        mixing.mix(documents(session, rows)) for session in (spark, spread_out)
    )
    assert shuffled_df.columns == broadcast_df.columns and collect_sorted(
        shuffled_df, "doc_id", "text"
    ) == collect_sorted(broadcast_df, "doc_id", "text")


def test_conflicting_targets_yield_valid_probabilities(profiles):
    targets = {"lang": {"en": 0.9, "de": 0.1}, "same": {"en": 0.1, "de": 0.9}}
    input_df = profiles.withColumn("same", F.col("lang"))
    decisions_df = mixing.with_sampling_decision(
        input_df, mixing.calibrate(input_df, targets, budget=0.2)
    )
    assert all(
        0 < probability <= 1
        for (probability,) in collect_sorted(
            decisions_df.select("probability").distinct()
        )
    )


def test_mix_returns_sampled_documents_unchanged_regardless_of_partitioning(spark):
    rng = Random(1)
    texts = [
        None,
        "",
        generate_text(rng, 50_000),
        *(generate_text(rng, 400) for _ in range(300)),
    ]
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice("aab"))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, "no id", None, None)]
    docs_df = documents(spark, rows)
    decisions_df = mixing.compute_mixing_decisions(docs_df)
    assert sorted(collect_sorted(decisions_df, "n_tokens")) == sorted(
        (len(split_words(row[1])),) for row in rows
    )

    sample_df = mixing.mix(docs_df.repartition(2))
    assert sample_df.columns == docs_df.columns and set(
        collect_sorted(sample_df, "topic", "sampled")
    ) == {("extra", "extra")}
    assert (
        collect_sorted(sample_df, "doc_id")
        == collect_sorted(decisions_df.filter("sampled"), "doc_id")
        != collect_sorted(docs_df, "doc_id")
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_sample_is_empty_when_input_has_no_tokens(spark, rows):
    assert mixing.mix(documents(spark, rows)).isEmpty()
