"""Validate fitted models and approximate aggregates against held-out labels and exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook.models import score_blend, sentiment
from rollbook.plans import common_sql as sql
from rollbook.plans import models, reports
from rollbook.reports import sketches
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import FEEDBACK
from tests.support import data_dir, make_df, run_sql, collect_sorted


def make_feedback_df(spark, *rows: tuple):
    """Build a feedback DataFrame from (text, label) pairs."""
    records = [
        {"feedback_id": str(i), "feedback_text": text, "sentiment_label": label}
        for i, (text, label) in enumerate(rows)
    ]
    return make_df(spark, FEEDBACK.ddl, records)


def test_scorer_beats_majority_baseline_on_holdout_set(spark):
    predictions = collect_sorted(
        models.evaluate_sentiment_model(spark, data_dir("sf0.01"))
    )
    hashes, true_labels, predicted_labels, scores = zip(*predictions)
    baseline_accuracy = max(Counter(true_labels).values()) / len(predictions)
    assert (
        mean(a == b for a, b in zip(true_labels, predicted_labels))
        >= baseline_accuracy + 0.15
    )
    assert {text_hash[0] for text_hash in hashes} == set("0123")
    assert all(-1 <= score <= 1 for score in scores)


def test_sentiment_scores_correlate_with_unseen_ratings(spark):
    enriched_df = models.enrich_sentiment(spark, data_dir("sf0.01"))
    assert enriched_df.count() == Dataset(spark, data_dir("sf0.01")).feedback.count()
    mean_scores = dict(
        collect_sorted(
            enriched_df.where("enriched").groupBy("rating").avg("sentiment_score")
        )
    )
    assert mean_scores["Excellent"] > 0.25 and mean_scores["Poor"] < -0.25


def test_scores_only_unlabelled_text_and_handles_negation(spark, warehouse):
    training_rows = [(f"day {day} was clear", "positive") for day in range(20)]
    training_rows += [(f"day {day} was not clear", "NEGATIVE ") for day in range(20)]
    sentiment.train_scorer(
        sentiment.get_labelled_examples(make_feedback_df(spark, *training_rows)),
        warehouse,
    )

    text_over_limit = "clear".ljust(sentiment.MAX_SCORED_CHARS) + "not clear " * 50
    texts = ["Clear!", "Not clear.", "🙂", text_over_limit]
    feedback_df = make_feedback_df(
        spark, *((text, " ") for text in texts), ("clear", "Mixed"), ("\t", None)
    )
    enriched_df = sentiment.enrich_feedback(
        feedback_df, sentiment.load_scorer(warehouse)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            enriched_df, "feedback_id", "enriched", "sentiment_label"
        )
    ] == [
        (True, "Positive"),
        (True, "Negative"),
        (True, "Neutral"),
        (True, "Positive"),
        (False, "Mixed"),
        (False, None),
    ]


def test_score_is_zero_without_training_data(spark, warehouse):
    feedback_df = make_feedback_df(spark, ("fine", None), ("fine", None))
    scorer = sentiment.train_scorer(
        sentiment.get_labelled_examples(feedback_df), warehouse
    )
    assert collect_sorted(
        sentiment.enrich_feedback(feedback_df, scorer), "sentiment_score"
    ) == [(0.0,), (0.0,)]


def test_custom_scorer_receives_only_unlabelled_rows(spark):
    @F.pandas_udf("double")
    def parse_score(texts: pd.Series) -> pd.Series:
        return texts.astype(float)

    texts = ["0.26", "0.25", "-0.25", "-0.26"]
    feedback_df = make_feedback_df(
        spark, *((text, None) for text in texts), ("no number", "Neutral")
    )
    enriched_df = sentiment.enrich_feedback(
        feedback_df, sentiment.Scorer.from_function("mine", parse_score)
    )
    labels = collect_sorted(
        enriched_df.where("enriched"), "feedback_id", "sentiment_label", "model_version"
    )
    assert [row[1:] for row in labels] == [
        (label, "mine") for label in ("Positive", "Neutral", "Neutral", "Negative")
    ]


def test_score_blend_matches_least_squares_fit_across_all_sheets(spark):
    header_aliases = [
        ("ka score",),
        ("khan acadmy score", "khan academy score"),
        ("learning minutes",),
    ]
    exprs = ", ".join(
        sql.parse_number(sql.cell_by_header_ignore_case(*names))
        for names in header_aliases
    )
    rows = collect_sorted(
        run_sql(
            f"SELECT {exprs} FROM {sql.ROWS} WHERE {sql.IS_SCORE_SHEET}",
            data_dir("sf0.01"),
        )
    )
    observed = np.array([row for row in rows if None not in row])
    design_matrix = np.column_stack([np.ones(len(observed)), observed[:, 1:]])
    weights, [squared_error], *_ = np.linalg.lstsq(design_matrix, observed[:, 0])

    expected = (len(observed), *weights, (squared_error / len(observed)) ** 0.5)
    assert collect_sorted(models.fit_score_blend(spark, data_dir("sf0.01"))) == [
        pytest.approx(expected, rel=1e-8)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 1.0, 5.0), (2.0, 3.0, 4.0)],
        [(float(i**2), 0.1, float(i)) for i in range(9)],
        [(float(i**2), i * 0.1, 7 + i * 0.3) for i in range(9)],
    ],
    ids=["no rows", "two rows", "constant score", "collinear"],
)
def test_rank_deficient_blend_returns_null_weights(spark, rows):
    fit_df = score_blend.fit_blend(
        make_df(spark, "blend DOUBLE, score DOUBLE, minutes DOUBLE", rows)
    )
    assert collect_sorted(fit_df) == [(len(rows), None, None, None, None)]


def assert_close_to_exact_counts(estimates_df, registrations_df):
    cohort_id = F.coalesce("cohort_name", F.lit("Unknown")).alias("cohort_id")
    exact_df = registrations_df.cube(cohort_id, "program_selection").agg(
        F.count("*"), F.count_distinct("learner_id")
    )
    for estimated, exact in zip(
        collect_sorted(estimates_df), collect_sorted(exact_df), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= max(2, 0.03 * exact[3])


def test_approx_distinct_learners_handles_edge_cases(spark, awkward_dir):
    estimates_df = reports.approx_distinct_learners(spark, awkward_dir)
    assert_close_to_exact_counts(
        estimates_df, Dataset(spark, awkward_dir).registrations
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    registrations_df = spark.range(600_000).selectExpr(
        "string(id % 250007) AS learner_id",
        "string(id % 2) AS cohort_name",
        "string(id % 3) AS program_selection",
    )
    sketches_df = sketches.learner_sketches(registrations_df)
    assert (
        sketches_df.agg(F.max(F.length("learners"))).first()[0]
        < 2**sketches.SKETCH_PRECISION + 100
    )
    assert_close_to_exact_counts(
        sketches.estimate_distinct_learners(sketches_df), registrations_df
    )


def test_estimates_are_invariant_to_duplicates_order_and_partitioning(spark):
    df = Dataset(spark, data_dir("sf0.1")).registrations
    variants = (df, df.orderBy("learner_id").coalesce(1), df.union(df).repartition(7))
    baseline, ordered, duplicated = (
        collect_sorted(
            sketches.estimate_distinct_learners(sketches.learner_sketches(variant))
        )
        for variant in variants
    )
    assert ordered == baseline
    assert duplicated == [
        (*group, 2 * submissions, estimate)
        for *group, submissions, estimate in baseline
    ]


def test_approx_percentiles_are_within_rank_tolerance(spark, awkward_dir):
    exact_sql = sql.union(
        f"""SELECT coalesce({sql.FOLDER_COHORT}, 'Unknown'), '{measure}', list({measure} ORDER BY {measure})
        FROM {sql.SCORES} WHERE {measure} IS NOT NULL GROUP BY ALL"""
        for measure in sql.MEASURES
    )
    for folder in (awkward_dir, data_dir("sf0.1")):
        estimated = collect_sorted(reports.approx_score_percentiles(spark, folder))
        for row, (*group, values) in zip(
            estimated, collect_sorted(run_sql(exact_sql, folder)), strict=True
        ):
            assert row[:3] == (*group, len(values))
            tolerance = 0.01 * len(values) + 1
            for quantile, value in zip(sketches.QUANTILES.values(), row[3:]):
                min_rank = bisect_left(values, value) + 1
                max_rank = bisect_right(values, value)
                assert (
                    value in values
                    and min_rank - tolerance
                    <= quantile * len(values)
                    <= max_rank + tolerance
                )
