"""Transform registration forms into pseudonymized Silver rows. Emails and names are stored separately."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.bronze.layouts import (
    Layout,
    match_ignore_case,
    match_substring,
    match_exact,
)
from rollbook.functions.answers import gpa_on_four_points, where_heard_category
from rollbook.functions.paths import program_of
from rollbook.functions.sharing import transform_columns
from rollbook.functions.text import (
    MAX_ANSWER_LENGTH,
    cut,
    filled,
    pseudonym,
    sql_literals,
    strip,
)
from rollbook.functions.times import parse_time, utc_date
from rollbook.operators.frames import union_all
from rollbook.silver.loader import INVALID_EMAIL, SOURCE_COLUMNS, Loader
from rollbook.silver.run_log import FAILED
from rollbook.sources import tables

FORMS_PREFIX = "forms/"
SCHEMA_VERSION = "v1"
UNKNOWN_COHORT = "Unknown"

# The form tool's built-in "Email" column is usually "anonymous", so user-entered columns take precedence.
EMAIL_NAMES = ("Email1", "Email2", "Email Address", "Email")

TIMES = ("start_time", "completion_time", "last_modified_time")
_FREE_TEXT_COLUMNS = (
    "highschool_name",
    "citizenship",
    "commitment_per_week",
    "grade",
    "telegram_username",
)
_MAX_YES_NO = 10


def _form_path_filter(prefix: str) -> str:
    is_spreadsheet = "source_file LIKE ANY ('%.csv', '%.xlsx', '%.xls')"
    return f"startswith(source_file, {sql_literals(prefix)}) AND {is_spreadsheet}"


FORM = Layout(
    at_path=_form_path_filter(FORMS_PREFIX),
    roles={
        "email": match_ignore_case(*EMAIL_NAMES),
        "form_id": match_ignore_case("Id"),
        "gpa": match_ignore_case("GPA (100 or 4.0)?", "GPA (100)?", "GPA"),
        "linkedin_follow": match_substring("linkedin"),
        "full_name": match_exact("Full Name"),
        "start_time": match_exact("Start time"),
        "completion_time": match_exact("Completion time"),
        "last_modified_time": match_exact("Last modified time"),
        "highschool_name": match_exact("Highschool Name"),
        "citizenship": match_exact("Citizenship"),
        "grade": match_exact("Grade"),
        "commitment_per_week": match_exact(
            "How much time do you plan to commit per week?"
        ),
        "telegram_username": match_exact("Telegram user name (@your user name)?"),
        "where_heard": match_exact("Where did you hear about this program?"),
    },
    needs=[match_ignore_case(*EMAIL_NAMES)],
)


def parse_form_times(exports: Exports, source_zone: str = "UTC") -> DataFrame:
    """Parse each submission's start, completion and last-modified times into timestamps."""
    submissions_df = exports.of(FORM.any_header(*TIMES)).read(clean=strip)
    parsed_df = transform_columns(
        submissions_df, TIMES, partial(parse_time, source_zone=source_zone)
    )
    return parsed_df.select("source_file", "row_idx", *TIMES)


def parse_form_gpas(exports: Exports) -> DataFrame:
    """Return each submission's raw GPA and its value on the 4-point scale."""
    submissions_df = exports.of(FORM.any_header("gpa")).read(clean=filled)
    return submissions_df.select(
        "source_file",
        "row_idx",
        F.col("gpa").alias("gpa_raw"),
        gpa_on_four_points("gpa").alias("gpa_4_scale"),
    )


def count_referral_answers(exports: Exports) -> DataFrame:
    """Return each distinct referral source answer with its category and response count."""
    submissions_df = exports.of(FORM.any_header("where_heard")).read(clean=filled)
    answer = F.coalesce(F.lower(cut("where_heard", MAX_ANSWER_LENGTH)), F.lit(""))
    return (
        submissions_df.groupBy(answer.alias("answer"))
        .agg(F.count("*").alias("responses"))
        .select(
            "answer",
            where_heard_category("answer").alias("where_heard_category"),
            "responses",
        )
    )


def derive_file_metadata(exports: Exports, source_zone: str = "UTC") -> DataFrame:
    """Derive each export's program from its file name and its cohort from its earliest submission month.

    Rows that will be rejected are included, so correcting one cannot change the file's cohort.
    """
    start_times_df = _parse_start_times(exports, source_zone)
    return (
        union_all([start_times_df, FORM.readable(exports.files).select("source_file")])
        .groupBy("source_file")
        .agg(
            F.min("start_time").alias("opened_at"),
            F.count("row_idx").alias("submissions"),
        )
        .select("source_file", *_program_and_cohort(), "submissions")
    )


def identity_columns() -> list[Column]:
    """Build the learner identity columns from the already trimmed ``email`` and ``full_name``."""
    return [
        pseudonym("email").alias("learner_id"),
        F.lower("email").alias("email_canonical"),
        F.coalesce(cut("full_name", MAX_ANSWER_LENGTH), F.lit("")).alias(
            "full_name_raw"
        ),
    ]


def registration_rows(
    exports: Exports, source_zone: str = "UTC", form: Layout = FORM
) -> DataFrame:
    """Clean submissions and flag those without an email as rejected. Duplicates are retained."""
    return clean_submissions(
        extract_raw_submissions(exports, source_zone, form), source_zone
    )


def extract_raw_submissions(
    exports: Exports, source_zone: str = "UTC", form: Layout = FORM
) -> DataFrame:
    """Extract each submission's raw values by column role, along with its file's program and cohort."""
    earliest_start_df = (
        _parse_start_times(exports, source_zone, form)
        .groupBy("source_file")
        .agg(F.min("start_time").alias("opened_at"))
    )
    sheets = exports.of(form)
    enriched_sheets = sheets.with_files(
        sheets.files.join(earliest_start_df, "source_file", "left")
    )
    return enriched_sheets.read("arrived_at", *_program_and_cohort())


def clean_submissions(
    raw_df: DataFrame,
    source_zone: str = "UTC",
    passthrough_columns: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """Derive the Silver and identity columns from raw submissions, retaining ``passthrough_columns``."""
    form_id = F.coalesce("form_id", F.col("row_idx").cast("string"))
    return raw_df.withColumns({role: filled(role) for role in FORM.roles}).select(
        *passthrough_columns,
        "arrived_at",
        F.when(F.col("email").isNull(), INVALID_EMAIL).alias("reject_reason"),
        F.concat_ws("_", "program_selection", "cohort_name", form_id).alias(
            "registration_id"
        ),
        *identity_columns(),
        *(parse_time(F.col(role), source_zone).alias(role) for role in TIMES),
        *(cut(role, MAX_ANSWER_LENGTH).alias(role) for role in _FREE_TEXT_COLUMNS),
        gpa_on_four_points("gpa").alias("gpa_4_scale"),
        where_heard_category(cut("where_heard", MAX_ANSWER_LENGTH)).alias(
            "where_heard_category"
        ),
        cut("linkedin_follow", _MAX_YES_NO).alias("linkedin_follow"),
        "program_selection",
        "cohort_name",
        F.lit(SCHEMA_VERSION).alias("schema_version"),
    )


def _parse_start_times(
    exports: Exports, source_zone: str, form: Layout = FORM
) -> DataFrame:
    submissions_df = (
        exports.of(form.any_header("start_time")).roles_only().read(clean=strip)
    )
    return submissions_df.withColumn(
        "start_time", parse_time(F.col("start_time"), source_zone)
    )


def _program_and_cohort() -> list[Column]:
    month = cut(utc_date("opened_at").cast("string"), len("YYYY-MM"))
    return [
        program_of("source_file").alias("program_selection"),
        F.coalesce(month, F.lit(UNKNOWN_COHORT)).alias("cohort_name"),
    ]


def build_registrations_loader(
    source_zone: str = "UTC", prefix: str = FORMS_PREFIX
) -> Loader:
    """Build a loader for forms under ``prefix`` whose timestamps are in ``source_zone``."""
    form = replace(FORM, at_path=_form_path_filter(prefix))
    return Loader(
        "registrations",
        form,
        tables.REGISTRATIONS,
        partial(registration_rows, source_zone=source_zone, form=form),
        refusal_status=FAILED,
        refusal_message="missing_email_column",
    )


REGISTRATIONS_LOADER = build_registrations_loader()
