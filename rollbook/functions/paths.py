"""Extract file metadata from paths such as ``scores/2025-05/site/name.csv``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.sharing import once
from rollbook.functions.times import MONTH_PATTERN

# (label, patterns) pairs. A label applies if the lowercased file name matches all of its patterns.
NameRules = Sequence[tuple[str, Sequence[str]]]

# Software comes first because its file names also contain "engineering". One form is misspelled "Enginerring".
PROGRAM_RULES: NameRules = (
    ("SE_Basics", ("software", "engineering|basics")),
    ("Engineering_Basics", ("basics", "engineering|enginerring")),
    ("Medicine_Basics", ("basics", "medicine")),
    ("SE_Basics", ("basics", "(?<![a-z0-9])se(?![a-z0-9])")),
    ("Law_Basics", ("basics", "law")),
)

FEEDBACK_TYPE_RULES: NameRules = (
    ("mentor", ("mentor",)),
    ("trainee", ("trainee|anonymous_rating",)),
)


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def landing_area(path: Column | str) -> Column:
    return F.substring_index(path, "/", 1)


def folder_cohort(path: Column | str) -> Column:
    """Return the second path segment if it is a valid ``YYYY-MM``, otherwise null."""
    return F.nullif(
        F.regexp_extract(path, rf"\A[^/]*/({MONTH_PATTERN})(?:/|\z)", 1), F.lit("")
    )


def program_of(path: Column | str, rules: NameRules = PROGRAM_RULES) -> Column:
    """Infer the programme from the file name."""
    return _first_matching_label(path, rules, default="Other")


def feedback_type_of(
    path: Column | str, rules: NameRules = FEEDBACK_TYPE_RULES
) -> Column:
    """Infer a feedback form's respondent type from its file name."""
    return _first_matching_label(path, rules, default="expert")


def _first_matching_label(path: Column | str, rules: NameRules, default: str) -> Column:
    def classify(name: Column) -> Column:
        labels = (
            F.when(name.rlike(_build_match_all_regex(patterns)), label)
            for label, patterns in rules
        )
        return F.coalesce(*labels, F.lit(default))

    return once(F.lower(file_name(path)), classify)


def _build_match_all_regex(patterns: Sequence[str]) -> str:
    return r"(?s)\A" + "".join(f"(?=.*(?:{pattern}))" for pattern in patterns)
