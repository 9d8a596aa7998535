"""Normalize free-text form answers into categories, codes and comparable numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.numbers import round_exactly
from rollbook.functions.sharing import once
from rollbook.functions.text import (
    contains_any,
    fold,
    replace_literal,
    lookup_value,
    without,
)

# Keywords that identify how an applicant heard about the programme. The first matching category is used.
REFERRAL_SOURCE_KEYWORDS = {
    "social_media": (
        "telegram",
        "social",
        "facebook",
        "instagram",
        "linkedin",
        "twitter",
        "youtube",
    ),
    "word_of_mouth": (
        "friend",
        "word of mouth",
        "colleague",
        "school",
        "teacher",
        "referred",
        "family",
    ),
}

# Numeric codes for the feedback forms' rating scales, keyed by lowercased answer.
YES_NO_CODES = {"yes": 1, "no": 0}
ANSWER_CODES = {
    "excellent": 5,
    "very likely": 5,
    "very relevant": 5,
    "good": 4,
    "somewhat likely": 4,
    "somewhat relevant": 4,
    **YES_NO_CODES,
    **{str(digit): digit for digit in range(1, 6)},
}

SCHOOL_GRADES = ("9", "10", "11", "12")

MAX_GPA = 4
_PERCENT_SCALE_ABOVE = 10


def where_heard_category(
    answer: Column | str, words: Mapping[str, Sequence[str]] = REFERRAL_SOURCE_KEYWORDS
) -> Column:
    def categorize(lower_answer: Column) -> Column:
        matches = (
            F.when(contains_any(lower_answer, keywords), category)
            for category, keywords in words.items()
        )
        return F.coalesce(*matches, F.lit("other"))

    return once(F.lower(answer), categorize)


def answer_code(
    answer: Column | str, codes: Mapping[str, int] = ANSWER_CODES
) -> Column:
    """Look up the full answer in ``codes``, ignoring case and surrounding whitespace; null if not found."""
    return lookup_value(fold(answer), codes)


def gpa_on_four_points(stripped: Column | str) -> Column:
    """Parse an answer's leading number as a GPA on the 4-point scale, rounded to two decimal places.

    Commas are treated as decimal separators, and values above 10 as percentages.
    """

    def rescale(value: Column) -> Column:
        return F.when(value > _PERCENT_SCALE_ABOVE, value / 100 * MAX_GPA).otherwise(
            value
        )

    leading_number = F.regexp_extract(
        without(replace_literal(stripped, ",", "."), "%"), r"\A\d+\.?\d*", 0
    )
    return once(
        leading_number,
        lambda digits: F.nullif(digits, F.lit("")).cast("double"),
        lambda value: round_exactly(rescale(value), 2),
    )


def valid_gpa_or_null(gpa: Column) -> Column:
    """Return the GPA if it is within the 4-point scale, otherwise null."""
    return F.when(gpa.between(0, MAX_GPA), gpa)


def grade_band(grade: Column | str) -> Column:
    """Extract the school grade from an answer such as ``Grade 12`` or ``11th``, defaulting to ``other``."""
    digits = F.regexp_extract(grade, r"\d+", 0)
    return F.when(digits.isin(*SCHOOL_GRADES), digits).otherwise("other")
