"""Load score sheets of several layouts. Their precomputed totals and ranks are stale and not loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.bronze.layouts import Layout, match_ignore_case
from rollbook.functions.numbers import parse_number, shortest_text
from rollbook.functions.sharing import transform_elements, transform_columns
from rollbook.functions.text import (
    MAX_IDENTIFIER_LENGTH,
    MAX_LABEL_LENGTH,
    cut,
    filled,
    strip,
)
from rollbook.operators.dedup import flag_first
from rollbook.operators.digests import pack_digests, unpack_digests
from rollbook.silver.activity import HAS_ACTIVITY_HINT
from rollbook.silver.loader import DUPLICATE, INCOMPLETE, SOURCE_COLUMNS, Loader
from rollbook.sources import tables
from rollbook.sources.tables import MEASURES

BOTH_FIELDS = "Both"

IDENTIFIERS = ("email", "user_name", "name")

# Deduplication key for score rows. The percentage is excluded because it is derived from the quiz score.
SCORE_LABELS = ("learner_identifier", "cohort", "field")
SCORE_VALUES = ("quiz_score", "ka_score", "learning_minutes")

# Header names for the platform score; the first matches a typo in the source sheets.
PLATFORM_SCORE_NAMES = ("Khan Acadmy score", "Khan Academy score")
BLENDED_SCORE_NAME = "KA Score"

_IN_SCORE_FOLDER = (
    "startswith(source_file, 'scores/') AND endswith(source_file, '.csv')"
)

SCORE_SHEET = Layout(
    at_path=f"{_IN_SCORE_FOLDER} AND NOT ({HAS_ACTIVITY_HINT})",
    roles={
        "email": match_ignore_case("Email Address", "Email"),
        "user_name": match_ignore_case("User name", "User-name"),
        "name": match_ignore_case("Name"),
        "cohort": match_ignore_case("Cohort"),
        "quiz_score": match_ignore_case("Quiz score"),
        "quiz_pct": match_ignore_case("Quiz percentage"),
        "ka_score": match_ignore_case(*PLATFORM_SCORE_NAMES, BLENDED_SCORE_NAME),
        "learning_minutes": match_ignore_case("Learning Minutes"),
    },
    needs=[
        match_ignore_case("Quiz score"),
        match_ignore_case("Cohort", "Quiz percentage"),
    ],
)


def extract_field(cohort: Column) -> Column:
    """Extract the field of study from a cohort label such as ``Law Basics``."""
    without_suffix = strip(F.replace(cohort, F.lit("Basics")))
    return F.when(cohort.contains(BOTH_FIELDS), BOTH_FIELDS).otherwise(without_suffix)


def row_hash() -> Column:
    """Hash a score row before its labels are truncated, using the same format as the historical data."""
    values = F.array_join(
        transform_elements(F.array(*SCORE_VALUES), shortest_text), "|", "None"
    )
    return F.sha2(F.concat_ws("|", *SCORE_LABELS, values), 256)


def score_rows(exports: Exports) -> DataFrame:
    """Clean score rows, rejecting those without a learner identifier and then duplicates within a file."""
    cleaned_df = clean_scores(exports.of(SCORE_SHEET).read())
    reject_reason = F.when(F.isnull("learner_identifier"), INCOMPLETE).when(
        ~F.col("is_first"), DUPLICATE
    )
    flagged_df = flag_first(
        pack_digests(cleaned_df, "row_hash"),
        ["source_file", "row_hash"],
        "row_idx",
        "is_first",
    )
    return unpack_digests(flagged_df, "row_hash").withColumn(
        "reject_reason", reject_reason
    )


def clean_scores(
    raw_df: DataFrame, passthrough_columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Derive the Silver columns from raw score rows, retaining ``passthrough_columns``."""
    parsed_df = transform_columns(raw_df, MEASURES, strip, parse_number).select(
        *passthrough_columns,
        F.coalesce(*map(filled, IDENTIFIERS)).alias("learner_identifier"),
        F.coalesce(strip("cohort"), F.lit("")).alias("cohort"),
        *MEASURES,
    )
    return parsed_df.withColumn("field", extract_field(F.col("cohort"))).withColumns(
        {
            "row_hash": F.when(F.isnotnull("learner_identifier"), row_hash()),
            "learner_identifier": cut("learner_identifier", MAX_IDENTIFIER_LENGTH),
            "cohort": cut("cohort", MAX_LABEL_LENGTH),
            "field": cut("field", MAX_LABEL_LENGTH),
        }
    )


SCORES_LOADER = Loader(
    "scores",
    SCORE_SHEET,
    tables.SCORES,
    score_rows,
    refusal_message="unsupported_scores_schema",
    watches=_IN_SCORE_FOLDER,
    hand_over_message="skipped_non_scores_file_routed_to_ka_activity",
)
