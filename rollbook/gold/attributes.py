"""Derive a standardized citizenship and grade band for each learner from free-text answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.answers import grade_band
from rollbook.functions.text import filled, strip
from rollbook.operators.joins import lookup_join, with_group_aggregates
from rollbook.silver.duplicates import submitted_at
from rollbook.sources.tables import GOLD, Table

MIN_TERM_LEARNERS = 5
OTHER_CITIZENSHIP = "Other"

CITIZENSHIP_SPELLINGS = Table(
    GOLD,
    "citizenship_spellings",
    "plain_form STRING NOT NULL, term STRING NOT NULL, spelling STRING NOT NULL, learners BIGINT NOT NULL",
)
LEARNER_ATTRIBUTES = Table(
    GOLD,
    "learner_attributes",
    "learner_id STRING NOT NULL, citizenship STRING, citizenships_given BIGINT NOT NULL, grade_band STRING",
    key=("learner_id",),
)


def build_citizenship_vocabulary(
    registrations: DataFrame, min_learners: int = MIN_TERM_LEARNERS
) -> DataFrame:
    """Map each spelling to a canonical ``term``, for answers given by at least ``min_learners`` learners.

    Answers are grouped ignoring case, spacing and punctuation. The most frequent spelling is the ``term``.
    """
    answers = registrations.withColumns(
        {"plain_form": _normalize_citizenship(), "spelling": strip("citizenship")}
    )
    learner_counts = (
        answers.dropna(subset="plain_form")
        .groupingSets(
            [["plain_form", "spelling"], ["plain_form"]], "plain_form", "spelling"
        )
        .agg(F.count_distinct("learner_id").alias("learners"))
    )
    is_spelling = F.col("spelling").isNotNull()
    term = F.min(F.when(is_spelling, F.struct(-F.col("learners"), "spelling")))[
        "spelling"
    ]
    with_terms = with_group_aggregates(
        learner_counts,
        ["plain_form"],
        term.alias("term"),
        F.max("learners").alias("in_all"),
    )
    return with_terms.filter(is_spelling & (F.col("in_all") >= min_learners)).drop(
        "in_all"
    )


def learner_attributes(registrations: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each learner's latest canonical citizenship, distinct citizenship count and latest grade band."""

    def get_latest_non_null(tiebreaker: Column, value: Column) -> Column:
        answer = F.struct(
            -F.unix_micros(submitted_at()), tiebreaker, value.alias("value")
        )
        return F.min(F.when(value.isNotNull(), answer))

    learners = (
        registrations.groupBy(
            "learner_id", _normalize_citizenship().alias("plain_form")
        )
        .agg(
            get_latest_non_null(strip("citizenship"), _normalize_citizenship()).alias(
                "answer"
            ),
            get_latest_non_null(strip("grade"), filled("grade")).alias("grade"),
        )
        .groupBy("learner_id")
        .agg(
            F.count("plain_form").alias("citizenships_given"),
            F.min("answer")["value"].alias("plain_form"),
            F.min("grade")["value"].alias("grade"),
        )
    )
    terms = vocabulary.filter("spelling = term").select("plain_form", "term")
    return lookup_join(learners, terms, ["plain_form"], "left").select(
        "learner_id",
        F.when(
            F.col("plain_form").isNotNull(),
            F.coalesce("term", F.lit(OTHER_CITIZENSHIP)),
        ).alias("citizenship"),
        "citizenships_given",
        F.when(F.col("grade").isNotNull(), grade_band("grade")).alias("grade_band"),
    )


def _normalize_citizenship() -> Column:
    return F.nullif(
        F.regexp_replace(F.lower("citizenship"), r"[^\p{L}\p{Nd}]+", ""), F.lit("")
    )
