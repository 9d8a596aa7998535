"""Test quality rule evaluation against a pure Python reference. The low-quality texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import astuple
from random import Random

import pytest

from rollbook.llm import quality
from tests.llm.corpora import documents, generate_text, split_words
from tests.support import sort_rows, collect_sorted

CLEAN_TEXT = generate_text(Random(1), 120)
LINES = [
    " ".join(CLEAN_TEXT.split()[start : start + 10]) for start in range(0, 120, 10)
]
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(CLEAN_TEXT.split()[:49]),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 13),
    "odd_word_length": CLEAN_TEXT.replace(" ", "ungetümlich "),
    "mostly_repeated_lines": CLEAN_TEXT + "\nmore" * 4,
    "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "mostly_bullets": "".join(f" • {line}\n" for line in LINES),
    "many_cut_off_lines": "... \r\n".join(LINES),
    "broken_encoding": CLEAN_TEXT.replace("é", "\N{REPLACEMENT CHARACTER}"),
}


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "A ",
        "b ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\x85",
        "#",
        "&|<",
        "🙂",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=size % 60)) for size in range(900)]
    rows = [
        *enumerate([None, "a a a", "a a a a", generate_text(rng, 150_000), *texts]),
        (None, "x"),
        (1, "a a a"),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality.evaluate_rules(documents(spark, rows))
    assert collect_sorted(evaluated_df, *columns) == sort_rows(
        (doc_id, *counted(text)) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                CLEAN_TEXT,
                "\n".join(LINES),
                None,
                "A! " * 60,
            ]
        ),
    )


def test_each_low_quality_text_fails_only_its_target_rule(docs):
    verdicts = collect_sorted(
        quality.with_verdict(quality.evaluate_rules(docs)), "doc_id", "kept", "reasons"
    )
    expected = [
        *((False, rule) for rule in LOW_QUALITY_TEXTS),
        (True, ""),
        (True, ""),
        (False, "too_few_words"),
    ]
    assert [verdict[1:] for verdict in verdicts[:-1]] == expected


def test_ablation_matches_policy_with_rule_removed(docs):
    evaluated_df = quality.evaluate_rules(docs)
    failure_masks = [mask for (mask,) in collect_sorted(evaluated_df, "failure_bits")]

    def count_accepted(rules) -> int:
        return sum(
            not mask & quality.Policy("trial", tuple(rules)).mask
            for mask in failure_masks
        )

    expected = [
        (
            version,
            rule,
            count_accepted(rules),
            len(failure_masks) - count_accepted([rule]),
            count_accepted({*rules} - {rule}) - count_accepted(rules),
        )
        for version, rules in map(astuple, quality.POLICIES)
        for rule in rules
    ]
    columns = ("policy", "rule", "kept_docs", "failed_docs", "rescued_docs")
    assert collect_sorted(
        quality.compute_ablations(evaluated_df), *columns
    ) == sort_rows(expected)


def test_filter_applies_policy_and_preserves_input_columns(spark, docs):
    assert quality.filter_accepted(docs).columns == docs.columns
    assert collect_sorted(quality.filter_accepted(docs), "doc_id", "failure_bits") == [
        (10, "extra"),
        (11, "extra"),
    ]
    assert quality.filter_accepted(docs, quality.MINIMAL).count() == 10
    assert quality.filter_accepted(documents(spark, [])).isEmpty()


def test_query_plan_splits_text_once_without_python_udf_or_shuffle(spark, capsys):
    quality.filter_accepted(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_long_repetitive_text_is_measured_without_truncation(spark):
    evaluated_df = quality.evaluate_rules(
        documents(spark, [(1, "buy it now " * 100_000 + "please")])
    )
    assert collect_sorted(evaluated_df, "n_words", "n_repeat_words") == [
        (300_001, 300_000)
    ]
