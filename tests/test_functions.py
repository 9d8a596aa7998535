"""Tests for column functions against explicit cases and Python reference results. All data is synthetic."""

from __future__ import annotations

import math
import struct
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from rollbook.functions import answers, escapes, numbers, paths, text, times
from tests.support import make_df, sha256, utc


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "STRING") -> None:
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = (
            input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_strip_removes_only_unicode_whitespace(check):
    whitespace = [
        chr(code)
        for code in range(0x3100)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    zero_width = "\N{ZERO WIDTH SPACE}a"
    check(
        text.strip,
        {
            **{f"{s}a{s}b{s}": f"a{s}b" for s in whitespace},
            zero_width: zero_width,
            None: None,
        },
    )


def test_pseudonym_ignores_case_and_surrounding_whitespace(check):
    learner_id = sha256("pupil@school.example")
    check(
        text.pseudonym,
        {"pupil@school.example": learner_id, "\tPupil@School.Example ": learner_id},
    )


def test_sql_literals_escape_quotes_and_backslashes(spark):
    values = ["it's", "back\\slash", '"; --', "%_"]
    assert list(spark.sql(f"SELECT {text.sql_literals(*values)}").first()) == values


def test_parse_number_handles_formatted_and_invalid_input(check):
    valid = {
        "2,561.00": 2561.0,
        "94.29%": 94.29,
        "1 200": 1200.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1e2": 100,
    }
    invalid = ["absent", "6d", "0x1p3", "inf", "1e999", "1_000", "１２", ".", "", None]
    check(numbers.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_whole_truncates_toward_zero_within_int64_range(check):
    cases = {
        7.8: 7,
        -2.6: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        None: None,
    }
    check(numbers.whole, cases, "DOUBLE")


def test_shortest_text_matches_python_repr(check):
    rng = Random(1)
    mantissas = [float(f"{rng.random():.{rng.randrange(15)}e}") for _ in range(2000)]
    values = [
        float(f"{value * 10.0 ** rng.randrange(-30, 30):.14e}") for value in mantissas
    ]
    values += [8.0, -0.0, 150.25, 1e7, 1e-4, 9.9e-5, 1e16, 2e23, 0.1 + 0.2]
    check(numbers.shortest_text, {value: repr(value) for value in values}, "DOUBLE")


def test_shortest_text_round_trips_doubles(check):
    rng = Random(2)
    values = filter(
        math.isfinite, (struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000))
    )
    check(
        lambda value: numbers.shortest_text(value).cast("double"),
        {v: v for v in values},
        "DOUBLE",
    )


def test_round_exactly_matches_python_round(check):
    cases = {step / 1000: round(step / 1000, 2) for step in range(0, 12_000, 5)}
    check(
        lambda value: numbers.round_exactly(value, 2),
        {**cases, 1234.125: 1234.12},
        "DOUBLE",
    )


def test_gpa_scale_normalization(check):
    valid = {
        "3.52": 3.52,
        "95": 3.8,
        "80%": 3.2,
        "3.2-3.9": 3.2,
        "3,5": 3.5,
        "10": 10.0,
        "11": 0.44,
    }
    invalid = ["Above average", "-2", ".9", "9" * 400, None]
    check(
        answers.gpa_on_four_points, {**valid, "2.675": 2.67, **dict.fromkeys(invalid)}
    )


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(check):
    valid = {
        "6/30/2025 19:24": "2025-06-30 19:24",
        "06/01/25": "2025-06-01",
        "1/12/25 12:05 AM": "2025-01-12 00:05",
        "1/2/2026 12:05:09 PM": "2026-01-02 12:05:09",
        "1/2/2026 1:12:09 PM": "2026-01-02 13:12:09",
        "3/9/2025 2:30": "2025-03-09 02:30",
        "2025-06-30": "2025-06-30",
        "2025-06-30T19:24:05+03:00": "2025-06-30 16:24:05",
        "2025-06-30 19:24:05-00:30": "2025-06-30 19:54:05",
        "1969-12-31 23:59:59.9999999Z": "1969-12-31 23:59:59",
    }
    invalid = [
        "2/30/2025",
        "1/2/2026 24:00",
        "1/2/2026 0:05 AM",
        "1/2/2026 1:05:60",
        "1/1/0000",
    ]
    unsupported = [
        "2025",
        "2025-6-30",
        "2025-06-30 19:24",
        "2025-06-30Z",
        "1/2/202",
        "soon",
        "",
        None,
    ]
    cases = {raw: utc(expected) for raw, expected in valid.items()}
    check(times.parse_time, {**cases, **dict.fromkeys(invalid + unsupported)})


def test_source_timezone_applies_only_to_naive_timestamps(check):
    cases = {
        "6/30/2025 19:24": utc("2025-06-30 16:24"),
        "2025-06-30T19:24:00Z": utc("2025-06-30 19:24"),
    }
    check(lambda value: times.parse_time(value, "Africa/Nairobi"), cases)


def test_dates_are_in_utc(check):
    cases = {
        utc("2025-07-01"): date(2025, 7, 1),
        utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check(times.utc_date, cases, "TIMESTAMP")


def test_program_is_derived_from_file_name_only(check):
    check(
        paths.program_of,
        {
            "forms/SE Basics Registration.csv": "SE_Basics",
            "forms/Software Engineering Basics.csv": "SE_Basics",
            "forms/Enginerring_Basics.csv": "Engineering_Basics",
            "forms/LAW_BASICS.xlsx": "Law_Basics",
            "forms/Course Basics.csv": "Other",
            "forms/medicine basics/list.csv": "Other",
        },
    )


def test_feedback_type(check):
    cases = {
        "a/SessionFeedbackFromMentors.csv": "mentor",
        "a/Anonymous_rating.csv": "trainee",
    }
    check(paths.feedback_type_of, {**cases, "mentor/Session Feedback.csv": "expert"})


def test_folder_cohort_requires_valid_month_in_second_path_segment(check):
    invalid_paths = [
        "a/2025-13/b.csv",
        "a/2025-05x/b.csv",
        "2025-05/a/b.csv",
        "a/b/2025-05/c.csv",
        "a.csv",
    ]
    check(
        paths.folder_cohort,
        {"a/2025-05/b.csv": "2025-05", **dict.fromkeys(invalid_paths)},
    )


def test_social_media_takes_precedence_over_word_of_mouth(check):
    cases = {"A friend on Telegram": "social_media", "HighSCHOOL club": "word_of_mouth"}
    check(answers.where_heard_category, {**cases, "radio": "other", None: "other"})


def test_answer_code_requires_full_match(check):
    check(
        answers.answer_code,
        {" very LIKELY": 5, "No": 0, "3": 3, "6": None, "Good enough": None},
    )


def test_escapes_are_decoded_in_single_left_to_right_pass(check):
    # Synthetic text, deliberately corrupted for this test.
    cases = {
        "It_x0092_s 🙂_x000d_": ("It\N{RIGHT SINGLE QUOTATION MARK}s 🙂\r", 2),
        "_x005F_x0041_": ("_x0041_", 1),
        "_x0081__xD83D__x0000_x0041_": ("_x0081__xD83D__x0000_x0041_", 0),
        "_x12_ _X0041_": ("_x12_ _X0041_", 0),
        "": ("", 0),
        None: (None, 0),
    }
    check(
        escapes.repair_escapes, {raw: expected for raw, (expected, _) in cases.items()}
    )
    check(escapes.count_repairs, {raw: count for raw, (_, count) in cases.items()})
