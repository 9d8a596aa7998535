"""The results of ``rollbook.plans.cleaning`` in DuckDB SQL."""

from __future__ import annotations

from rollbook.plans.common_sql import (
    CELLS,
    FILES,
    FORM_ACCEPTED,
    FORM_ROWS,
    HAS_MEASURE,
    HISTORY,
    IS_FEEDBACK,
    IS_FORM,
    LATEST_SCORE_FIRST,
    MEASURES,
    PROGRAM,
    ROWS,
    SCORE_ROWS,
    SCORES,
    SCORES_ACCEPTED,
    SPACE,
    cell_by_header_containing,
    expand_template,
    cell_by_header,
    filled,
    finite_or_null,
    normalize_text,
    parse_number,
    strip,
    parse_timestamp,
    union,
)

_TIMES = ("start_time", "completion_time", "last_modified_time")

HEARD_CATEGORY = """CASE
    WHEN regexp_matches(answer, 'telegram|social|facebook|instagram|linkedin|twitter|youtube')
        THEN 'social_media'
    WHEN regexp_matches(answer, 'friend|word of mouth|colleague|school|teacher|referred|family')
        THEN 'word_of_mouth'
    ELSE 'other' END"""
HEARD_ANSWER = f"coalesce(lower(left({strip('where_heard')}, 10000)), '')"

NORMALIZE_FORM_TIMES = f"""
SELECT source_file, row_idx, {expand_template(f"timezone('UTC', {parse_timestamp('stripped.@')}) AS @", _TIMES)}
FROM (SELECT source_file, row_idx, {expand_template(strip("@") + " AS @", _TIMES)} FROM {FORM_ROWS}) AS stripped
"""

NORMALIZE_GPA = rf"""
WITH typed AS (SELECT source_file, row_idx, {filled("gpa")} AS gpa_raw FROM {FORM_ROWS}),
leading_number AS (
    SELECT *, TRY_CAST(
        regexp_extract(replace(replace(gpa_raw, ',', '.'), '%', ''), '^\d+\.?\d*') AS DOUBLE) AS v
    FROM typed)
SELECT source_file, row_idx, gpa_raw,
    printf('%.2f', {finite_or_null("CASE WHEN v > 10 THEN (v / 100) * 4 ELSE v END")})::DOUBLE AS gpa_4_scale
FROM leading_number
"""

REGISTRATION_FILE_FACTS = f"""
SELECT source_file, {PROGRAM} AS program_selection,
    coalesce(strftime(timezone('UTC', min(start_time)), '%Y-%m'), 'Unknown') AS cohort_name,
    count(row_idx) AS submissions
FROM {FILES} LEFT JOIN ({NORMALIZE_FORM_TIMES}) USING (source_file)
WHERE {IS_FORM} AND names IS NOT NULL
GROUP BY source_file
"""

CLASSIFY_WHERE_HEARD = f"""
SELECT answer, {HEARD_CATEGORY} AS where_heard_category, count(*) AS responses
FROM (SELECT {HEARD_ANSWER} AS answer FROM {FORM_ROWS})
GROUP BY answer
"""

ENCODE_ANSWERS = f"""
SELECT *, CASE
    WHEN lower(answer) IN ('excellent', 'very likely', 'very relevant') THEN 5
    WHEN lower(answer) IN ('good', 'somewhat likely', 'somewhat relevant') THEN 4
    WHEN lower(answer) = 'yes' THEN 1
    WHEN lower(answer) = 'no' THEN 0
    WHEN regexp_full_match(answer, '[1-5]') THEN TRY_CAST(answer AS INTEGER) END AS answer_code
FROM (
    SELECT source_file, row_idx, (place - 1)::INTEGER AS header_position, name AS question,
        {filled("cell")} AS answer
    FROM {CELLS}
    WHERE {IS_FEEDBACK} AND regexp_matches(lower(name), 'rating|recommend|convenient'))
WHERE answer IS NOT NULL
"""


def _first_value(attribute: str) -> str:
    return f"arg_min(label, row_idx) FILTER (attribute = '{attribute}' AND label IS NOT NULL)"


_ANSWERS = (
    "rating_experience, rating_recommend, text_like_most, text_least_liked, text_wish"
)

COLLAPSE_FEEDBACK = f"""
SELECT source_file, min(row_idx) AS first_row_idx,
    sha256(to_json([source_file, {_ANSWERS}])::VARCHAR) AS feedback_id,
    count(*) AS source_rows, {_ANSWERS},
    {_first_value("Overall Sentiment")} AS sentiment_overall,
    {_first_value("Liked most Sentiment")} AS sentiment_like_most,
    {_first_value("Liked least Sentiment")} AS sentiment_least_liked,
    {_first_value("Wish Sentiment")} AS sentiment_wish
FROM (
    SELECT source_file, row_idx,
        {filled(cell_by_header("Attribute"))} AS attribute,
        {filled(cell_by_header("Value"))} AS label,
        {filled(cell_by_header_containing("general experience"))} AS rating_experience,
        {filled(cell_by_header_containing("recommend"))} AS rating_recommend,
        {filled(cell_by_header_containing("like most"))} AS text_like_most,
        {filled(cell_by_header_containing("least like"))} AS text_least_liked,
        {filled(cell_by_header_containing("you wish"))} AS text_wish
    FROM {ROWS}
    WHERE {IS_FEEDBACK} AND list_has_all(names, ['Attribute', 'Value']))
GROUP BY source_file, {_ANSWERS}
"""

# Windows-1252 characters for 0x80-0x9F, with a question mark for each undefined code.
_WINDOWS_1252 = "€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ"

REPAIR_TEXT = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM feedback),
pieces AS (
    SELECT id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT id, regexp_extract_all(feedback_text, '(?s)_x[0-9A-Fa-f]{{4}}_|.') AS found
        FROM numbered)),
decoded AS (
    SELECT *, CASE
        WHEN code BETWEEN 128 AND 159 THEN nullif(substr('{_WINDOWS_1252}', code - 127, 1), '?')
        WHEN code > 0 AND code NOT BETWEEN 55296 AND 57343 THEN chr(code) END AS meant
    FROM (SELECT *, CASE WHEN length(piece) = 7 THEN ('0x' || substr(piece, 3, 4))::INTEGER END AS code
        FROM pieces))
SELECT source_file, feedback_id,
    coalesce(string_agg(coalesce(meant, piece), '' ORDER BY place), feedback_text) AS repaired_text,
    count(meant) AS replacements
FROM numbered LEFT JOIN decoded USING (id)
GROUP BY id, source_file, feedback_id, feedback_text
"""


def _select_failed_rows(
    check_name: str, reason: str, raw_value: str, condition: str
) -> str:
    return f"""SELECT source_file, row_idx, '{check_name}' AS check_name, '{reason}' AS reject_reason,
        {raw_value}::VARCHAR AS raw_value FROM checked WHERE {condition}"""


def _all_blank(*roles: str) -> str:
    return f"coalesce({expand_template(filled('@'), roles)}) IS NULL"


_SCORE_CHECKS = [
    _select_failed_rows(
        "identifier", "incomplete", "NULL", _all_blank("email", "user_name", "name")
    ),
    _select_failed_rows("measures", "incomplete", "NULL", _all_blank(*MEASURES)),
    *(
        _select_failed_rows(
            role,
            "numeric_parse_error",
            role,
            f"{strip(role)} <> '' AND {parse_number(role)} IS NULL",
        )
        for role in MEASURES
    ),
]

STRICT_SCORE_CHECKS = f"""
WITH checked AS (SELECT * FROM {SCORE_ROWS} WHERE {SCORES_ACCEPTED})
{union(_SCORE_CHECKS)}
"""

_IS_VALID_EMAIL = (
    rf"regexp_full_match({strip('email')}, '[^@{SPACE}]+@[^@{SPACE}]+\.[^@{SPACE}]+')"
)
_REGISTRATION_CHECKS = [
    _select_failed_rows(
        "email", "invalid_email", "email", f"{_IS_VALID_EMAIL} IS NOT TRUE"
    ),
    _select_failed_rows(
        "gpa",
        "numeric_parse_error",
        "gpa",
        "gpa_raw IS NOT NULL AND gpa_4_scale IS NULL",
    ),
    _select_failed_rows("gpa", "out_of_range", "gpa", "gpa_4_scale > 4"),
    *(
        _select_failed_rows(role, "incomplete", role, _all_blank(role))
        for role in ("full_name", *_TIMES[:2])
    ),
    *(
        _select_failed_rows(
            role, "invalid_time", role, f"{strip(role)} <> '' AND parsed_{role} IS NULL"
        )
        for role in _TIMES[:2]
    ),
]

STRICT_REGISTRATION_CHECKS = f"""
WITH checked AS (
    SELECT forms.*, gpa_raw, gpa_4_scale, {expand_template("times.@ AS parsed_@", _TIMES)}
    FROM {FORM_ROWS} AS forms
    JOIN ({NORMALIZE_GPA}) USING (source_file, row_idx)
    JOIN ({NORMALIZE_FORM_TIMES}) AS times USING (source_file, row_idx)
    WHERE {FORM_ACCEPTED})
{union(_REGISTRATION_CHECKS)}
"""


def _extract_email(member: str) -> str:
    json_path = f"""'$."{member}"'"""
    return f"""CASE WHEN json_type(members, {json_path}) = 'VARCHAR'
        AND contains(json_extract_string(members, {json_path}), '@')
        THEN json_extract_string(members, {json_path}) END"""


REPLAY_REJECTS = f"""
WITH distinct_rejects AS (
    SELECT source_file, min(ingestion_time) AS first_rejected_at,
        CASE WHEN json_type(TRY_CAST(raw_row AS JSON)) = 'OBJECT' THEN raw_row END AS members
    FROM rejects
    WHERE loader = 'registrations' AND reject_reason = 'invalid_email'
    GROUP BY source_file, raw_row),
searched AS (
    SELECT *, coalesce({", ".join(map(_extract_email, ("Email1", "Email2", "Email Address", "Email")))})
        AS email
    FROM distinct_rejects)
SELECT source_file,
    coalesce(json_extract_string(members, '$.ID'), json_extract_string(members, '$.Id')) AS form_id,
    CASE WHEN members IS NULL THEN 'unreadable' WHEN email IS NULL THEN 'still_invalid'
        ELSE 'recovered' END AS outcome,
    sha256({normalize_text("email")}) AS learner_id, first_rejected_at
FROM searched
"""

DEDUP_REGISTRATIONS = """
SELECT *, submission_no = 1 AS is_first,
    submission_no = count(*) OVER (PARTITION BY learner_id) AS is_latest
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY learner_id ORDER BY submitted_at, source_file, registration_id) AS submission_no
    FROM (
        SELECT learner_id, source_file, registration_id,
            min(coalesce(start_time, ingestion_time)) AS submitted_at
        FROM registrations GROUP BY ALL))
"""

DEDUP_SCORES = f"""
SELECT learner_identifier, cohort, field, {expand_template("@", MEASURES)}, source_file, ingestion_time,
    count(*) OVER (PARTITION BY learner_identifier, cohort, field) - 1 AS dropped_rows
FROM {SCORES}
WHERE {HAS_MEASURE}
QUALIFY row_number() OVER (
    PARTITION BY learner_identifier, cohort, field ORDER BY {LATEST_SCORE_FIRST}) = 1
"""

REMOVE_REPEATED_LOADS = union(
    f"""SELECT '{table}' AS table_name, source_file, sum(copies)::BIGINT AS rows_before,
        count(*) AS rows_after, max(kept_at) AS last_kept_at
    FROM (SELECT * EXCLUDE (ingestion_time), count(*) AS copies, min(ingestion_time) AS kept_at
        FROM {relation} GROUP BY ALL)
    GROUP BY source_file""" for table, relation in HISTORY.items()
)
