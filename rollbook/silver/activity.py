"""Loader for learning platform activity exports: minutes and skill counts per learner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports, cell_at
from rollbook.bronze.layouts import Layout, match_ignore_case, match_snake_case
from rollbook.functions.numbers import parse_decimal, whole
from rollbook.functions.sharing import transform_columns
from rollbook.functions.text import MAX_IDENTIFIER_LENGTH, cut, filled, strip, without
from rollbook.silver.loader import INCOMPLETE, SOURCE_COLUMNS, Loader
from rollbook.sources import tables
from rollbook.sources.tables import COUNTERS

PROVIDER = "khan_academy"

# Substrings of the lowercased path that identify an activity export in any folder.
ACTIVITY_HINTS = ("learner_activity", "khan", "ka_activity", "all_assignments")
HAS_ACTIVITY_HINT = " OR ".join(
    f"contains(lower(source_file), '{hint}')" for hint in ACTIVITY_HINTS
)

# Any of these header columns identifies a file as an activity export.
_SIGNATURE_COLUMNS = [
    "student",
    "total learning minutes",
    "skills worked on",
    "attempted",
    "familiar",
    "proficient",
    "mastered",
]

ACTIVITY_EXPORT = Layout(
    at_path=f"endswith(source_file, '.csv') AND ({HAS_ACTIVITY_HINT})",
    roles={
        "learner": match_snake_case("student", "learner", "email", "name"),
        **{counter: match_snake_case(counter) for counter in COUNTERS},
    },
    needs=[match_ignore_case(*_SIGNATURE_COLUMNS)],
)


def activity_rows(exports: Exports) -> DataFrame:
    """Clean activity rows, rejecting those with no learner identifier. Unparseable counts default to 0."""
    parsed_df = transform_columns(
        exports.of(ACTIVITY_EXPORT).read(),
        COUNTERS,
        lambda cell: without(strip(cell), ","),
        parse_decimal,
        lambda value: F.zeroifnull(whole(value)),
    )
    learner_identifier = filled(F.coalesce("learner", cell_at("0")))
    return parsed_df.select(
        *SOURCE_COLUMNS,
        cut(learner_identifier, MAX_IDENTIFIER_LENGTH).alias("learner_identifier"),
        F.lit(PROVIDER).alias("provider_id"),
        *COUNTERS,
    ).withColumn("reject_reason", F.when(F.isnull("learner_identifier"), INCOMPLETE))


ACTIVITY_LOADER = Loader(
    "ka_activity",
    ACTIVITY_EXPORT,
    tables.ACTIVITY,
    activity_rows,
    refusal_message="unsupported_ka_activity_schema",
)
