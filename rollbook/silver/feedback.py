"""Loader for expert, mentor and trainee feedback forms, each of which has different questions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports, cell_at, cells_at, header_columns
from rollbook.bronze.layouts import Layout, match_substring, match_exact
from rollbook.functions.answers import ANSWER_CODES, answer_code
from rollbook.functions.escapes import repair_escapes
from rollbook.functions.numbers import parse_decimal
from rollbook.functions.paths import feedback_type_of
from rollbook.functions.sharing import transform_elements
from rollbook.functions.text import (
    MAX_ANSWER_LENGTH,
    MAX_DOCUMENT_LENGTH,
    MAX_IDENTIFIER_LENGTH,
    contains_any,
    cut,
    filled,
    strip,
)
from rollbook.operators.frames import union_all
from rollbook.silver.loader import SOURCE_COLUMNS, Loader
from rollbook.sources import tables

ANONYMOUS = "anonymous"

# Metadata columns added by the form tool; they are not answers.
FORM_TOOL_COLUMNS = (
    "ID",
    "Start time",
    "Completion time",
    "Email",
    "Name",
    "Last modified time",
)

# Keywords that identify rating-scale and yes/no questions.
SCALE_KEYWORDS = ("rating", "recommend", "convenient")

_PASSTHROUGH_COLUMNS = ("rating", "rating2", "sentiment_label", "model_version")

FEEDBACK_EXPORT = Layout(
    at_path=(
        "source_file LIKE 'feedback/%'"
        " AND lower(substring_index(source_file, '.', -1)) IN ('csv', 'xlsx', 'xls')"
    ),
    roles={
        "form_id": match_exact("ID"),
        "respondent": match_exact("Email", "Name"),
        "sentiment_label": match_exact("sentiment_label", "Sentiment", "sentiment"),
        "sentiment_score": match_exact("sentiment_score", "Sentiment score"),
        "model_version": match_exact("model_version"),
        "rating": match_substring("rating", but_not="rating2"),
        "rating2": match_substring("rating2", "recommendation"),
    },
    needs=(),
)

# Manually cleaned files have one row per submission and sentiment attribute. These mappings give
# the header keywords for their five questions and the attribute names.
_CLEANED_ANSWERS = {
    "rating_experience": "general experience",
    "rating_recommend": "recommend",
    "text_like_most": "like most",
    "text_least_liked": "least like",
    "text_wish": "you wish",
}
_CLEANED_SENTIMENTS = {
    "sentiment_overall": "Overall Sentiment",
    "sentiment_like_most": "Liked most Sentiment",
    "sentiment_least_liked": "Liked least Sentiment",
    "sentiment_wish": "Wish Sentiment",
}

# Maps each open-ended question to its sentiment column.
_OPEN_QUESTIONS = {
    "text_like_most": "sentiment_like_most",
    "text_least_liked": "sentiment_least_liked",
    "text_wish": "sentiment_wish",
}

CLEANED_EXPORT = Layout(
    at_path=FEEDBACK_EXPORT.at_path,
    roles={
        "attribute": match_exact("Attribute"),
        "value": match_exact("Value"),
        "rating": FEEDBACK_EXPORT.roles["rating"],
        **{
            role: match_substring(keyword) for role, keyword in _CLEANED_ANSWERS.items()
        },
    },
    needs=[match_exact("Attribute"), match_exact("Value")],
)


def feedback_rows(exports: Exports) -> DataFrame:
    """Clean responses, concatenating all answers except the two ratings into newline-separated text."""
    answer_columns = F.filter(
        header_columns(), lambda column: ~column["name"].isin(*FORM_TOOL_COLUMNS)
    )
    rating_positions = FEEDBACK_EXPORT.any_header("rating", "rating2").positions()
    text_positions = F.array_except(answer_columns["position"], rating_positions).alias(
        "free_answers"
    )
    responses_df = exports.of(FEEDBACK_EXPORT).read(text_positions, clean=strip)

    text = F.array_join(
        F.array_remove(transform_elements(cells_at("free_answers"), strip), ""), "\n"
    )
    feedback_id = F.coalesce(
        filled("form_id"), F.concat_ws("_", "source_file", "row_idx")
    )
    respondent = F.coalesce(filled("respondent"), F.lit(ANONYMOUS))
    return responses_df.select(
        *SOURCE_COLUMNS,
        F.lit(None).cast("string").alias("reject_reason"),
        cut(feedback_id, MAX_IDENTIFIER_LENGTH).alias("feedback_id"),
        cut(respondent, MAX_IDENTIFIER_LENGTH).alias("learner_identifier"),
        feedback_type_of("source_file").alias("feedback_type"),
        *(cut(role, MAX_ANSWER_LENGTH).alias(role) for role in _PASSTHROUGH_COLUMNS),
        F.nullif(cut(text, MAX_DOCUMENT_LENGTH), F.lit("")).alias("feedback_text"),
        parse_decimal(F.col("sentiment_score")).alias("sentiment_score"),
    )


def encode_scale_answers(
    exports: Exports, codes: Mapping[str, int] = ANSWER_CODES
) -> DataFrame:
    """Return one row per answer to a scale question, with its numeric code or null if it has none."""
    scale_columns = F.filter(
        header_columns(),
        lambda column: contains_any(F.lower(column["name"]), SCALE_KEYWORDS),
    )
    return (
        exports.of(FEEDBACK_EXPORT.any_header())
        .read(scale_columns.alias("scales"))
        .select("source_file", "row_idx", "cells", F.inline("scales"))
        .select(
            "source_file",
            "row_idx",
            F.col("position").alias("header_position"),
            F.col("name").alias("question"),
            filled(cell_at("position")).alias("answer"),
        )
        .filter(F.col("answer").isNotNull())
        .withColumn("answer_code", answer_code("answer", codes))
    )


def collapse_submissions(exports: Exports, *first_row_roles: str) -> DataFrame:
    """Pivot manually cleaned files to one row per submission, with a column per sentiment attribute.

    These files have no ids, so a submission is identified by its source file and five answers.
    ``first_row_roles`` names additional columns to take from each submission's first row.
    """

    def get_first_value(attribute: str) -> Column:
        is_match = (F.col("attribute") == attribute) & F.col("value").isNotNull()
        return F.min_by("value", F.when(is_match, F.col("row_idx")))

    submission_keys = ["source_file", *_CLEANED_ANSWERS]
    return (
        exports.of(CLEANED_EXPORT)
        .read(clean=filled)
        .groupBy(*submission_keys)
        .agg(
            F.min("row_idx").alias("first_row_idx"),
            F.count("*").alias("source_rows"),
            *(
                get_first_value(attribute).alias(name)
                for name, attribute in _CLEANED_SENTIMENTS.items()
            ),
            *(F.min_by(role, "row_idx").alias(role) for role in first_row_roles),
        )
        .select(
            "source_file",
            "first_row_idx",
            F.sha2(F.to_json(F.array(*submission_keys)), 256).alias("feedback_id"),
            "source_rows",
            *_CLEANED_ANSWERS,
            *_CLEANED_SENTIMENTS,
            *first_row_roles,
        )
    )


def extract_open_answers(exports: Exports) -> DataFrame:
    """Return one row per response and answered open-ended question, with its source sentiment label, if any."""
    raw_df = exports.of(
        replace(CLEANED_EXPORT, needs=(), unless=CLEANED_EXPORT.needs)
    ).read(clean=filled)
    cleaned_df = collapse_submissions(exports, "rating").withColumnRenamed(
        "first_row_idx", "row_idx"
    )
    answer_structs = (
        F.struct(
            F.lit(name).alias("question"),
            F.col(name).alias("answer"),
            F.col(label_column).alias("given_label"),
        )
        for name, label_column in _OPEN_QUESTIONS.items()
    )
    return (
        union_all([raw_df, cleaned_df])
        .select("source_file", "row_idx", F.inline(F.array(*answer_structs)), "rating")
        .dropna(subset="answer")
        .withColumn("answer", repair_escapes(F.col("answer")))
    )


FEEDBACK_LOADER = Loader("feedback", FEEDBACK_EXPORT, tables.FEEDBACK, feedback_rows)
