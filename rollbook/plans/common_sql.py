"""Building blocks of the DuckDB statements that restate each job's result.

The statements expect every table of a dataset as a view under its own name. They share no code or
constants with the jobs and take the plainest route, so that agreement between the two means something.
"""

from __future__ import annotations

RUN_TIME = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
FIRST_RUN = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
LOADED = "status IN ('SUCCESS', 'PARTIAL')"
PENDING = f"source_file NOT IN (SELECT source_file FROM run_log WHERE {LOADED})"

SPACE = r"\t-\r\x{85}\p{Z}"
DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

MEASURES = ("quiz_score", "quiz_pct", "ka_score", "learning_minutes")
COUNTERS = (
    "total_learning_minutes",
    "skills_worked_on",
    "skills_leveled_up",
    "skills_to_improve",
    "attempted",
    "familiar",
    "proficient",
    "mastered",
)
SILVER = ("registrations", "scores_raw", "ka_activity", "feedback")
LOADERS = ("registrations", "scores", "ka_activity", "feedback")


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def filled(text: str) -> str:
    return f"nullif({strip(text)}, '')"


def normalize_text(text: str) -> str:
    return f"lower({strip(text)})"


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_decimal(text: str) -> str:
    return finite_or_null(f"TRY_CAST(regexp_extract({text}, '^{DECIMAL}$') AS DOUBLE)")


def parse_number(text: str) -> str:
    return parse_decimal(f"regexp_replace({strip(text)}, '[,% ]', '', 'g')")


def count(text: str) -> str:
    return f"TRY_CAST(trunc({parse_number(text)}) AS BIGINT)"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def parse_timestamp(stripped: str) -> str:
    """The UTC time, without a zone, that stripped text stands for."""
    long_year = rf"regexp_replace({stripped}, '^(\d+/\d+/)(\d\d)( |$)', '\120\2\3')"
    clocks = ("", " %H:%M", " %H:%M:%S", " %I:%M %p", " %I:%M:%S %p")
    formats = ", ".join(f"'%m/%d/%Y{clock}'" for clock in clocks)
    offset = rf"regexp_extract({stripped}, '[+-]\d\d:\d\d$')"
    return rf"""(CASE
        WHEN regexp_full_match({stripped},
            '\d\d?/\d\d?/(\d\d|\d{{4}})( \d\d?:[0-5]\d(:[0-5]\d)?( [AP]M)?)?')
        THEN try_strptime({long_year}, [{formats}])
        WHEN regexp_full_match({stripped},
            '\d{{4}}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
        THEN try_strptime(replace(left({stripped}, 19), 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
            - coalesce(TRY_CAST(ltrim(nullif({offset}, ''), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY)
        END)"""


def utc_date(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))::DATE"


def month(text: str) -> str:
    return rf"nullif(regexp_extract({text}, '^\d{{4}}-(0[1-9]|1[0-2])$'), '')"


FOLDER_COHORT = month("split_part(source_file, '/', 2)")
FILE_NAME = "lower(split_part(source_file, '/', -1))"

PROGRAM = f"""CASE
    WHEN {FILE_NAME} LIKE '%software%' AND regexp_matches({FILE_NAME}, 'engineering|basics')
        THEN 'SE_Basics'
    WHEN {FILE_NAME} NOT LIKE '%basics%' THEN 'Other'
    WHEN regexp_matches({FILE_NAME}, 'engineering|enginerring') THEN 'Engineering_Basics'
    WHEN {FILE_NAME} LIKE '%medicine%' THEN 'Medicine_Basics'
    WHEN list_contains(regexp_extract_all({FILE_NAME}, '[a-z0-9]+'), 'se') THEN 'SE_Basics'
    WHEN {FILE_NAME} LIKE '%law%' THEN 'Law_Basics'
    ELSE 'Other' END"""

# Every file with its cleaned header as `names`, and the same in lower case as `lowered`.
FILES = f"""(
    SELECT *, list_transform(names, lambda name: lower(name)) AS lowered
    FROM (
        SELECT source_file, arrived_at, read_error,
            list_transform(header, lambda name: replace({strip("coalesce(name, '')")}, chr(160), ' '))
                AS names
        FROM bronze_files))"""

# Every row of a readable file with that file's columns. Missing cells are null.
ROWS = f"""(
    SELECT files.*, row_idx, list_transform(cells, lambda cell: CASE WHEN cell NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN cell END) AS cells
    FROM bronze_rows JOIN {FILES} AS files USING (source_file)
    WHERE names IS NOT NULL)"""

# One row per cell under the header, with its position `place` from 1.
CELLS = f"""(
    SELECT *, names[place] AS name, cells[place] AS cell
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS place FROM {ROWS}))"""


def place(header: str, *names: str) -> str:
    places = ", ".join(f"list_position({header}, '{name}')" for name in names)
    return f"coalesce({places})"


def find_header_position(condition: str) -> str:
    """The position of the leftmost lower-cased header ``name`` that meets a condition."""
    return f"list_position(list_transform(lowered, lambda name: {condition}), true)"


def cell_by_header(*names: str) -> str:
    return f"cells[{place('names', *names)}]"


def cell_by_header_ignore_case(*names: str) -> str:
    return f"cells[{place('lowered', *names)}]"


def cell_by_header_containing(word: str) -> str:
    condition = f"contains(name, '{word}')"
    return f"cells[{find_header_position(condition)}]"


def has(*names: str) -> str:
    return f"list_has_all(lowered, {list(names)})"


def union(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def expand_template(template: str, names) -> str:
    """A list of expressions, one per name, from a template with ``@`` in place of the name."""
    return ", ".join(template.replace("@", name) for name in names)


HAS_ACTIVITY_HINT = "regexp_matches(lower(source_file), 'learner_activity|khan|ka_activity|all_assignments')"
IS_FORM = (
    r"(source_file LIKE 'forms/%' AND regexp_matches(source_file, '\.(csv|xlsx|xls)$'))"
)
IN_SCORES = "(source_file LIKE 'scores/%.csv')"
IS_SCORE_SHEET = f"({IN_SCORES} AND NOT {HAS_ACTIVITY_HINT})"
IS_ACTIVITY = f"(source_file LIKE '%.csv' AND {HAS_ACTIVITY_HINT})"
IS_FEEDBACK = r"(source_file LIKE 'feedback/%' AND regexp_matches(lower(source_file), '\.(csv|xlsx|xls)$'))"

FORM_ACCEPTED = "list_has_any(lowered, ['email1', 'email2', 'email address', 'email'])"
SCORES_ACCEPTED = (
    f"({has('quiz score')} AND list_has_any(lowered, ['cohort', 'quiz percentage']))"
)
ACTIVITY_ACCEPTED = """list_has_any(lowered, ['student', 'total learning minutes',
    'skills worked on', 'attempted', 'familiar', 'proficient', 'mastered'])"""

FORM_ROLES = {
    "email": place("lowered", "email1", "email2", "email address", "email"),
    "form_id": place("lowered", "id"),
    "gpa": place("lowered", "gpa (100 or 4.0)?", "gpa (100)?", "gpa"),
    "linkedin_follow": find_header_position("contains(name, 'linkedin')"),
    "full_name": place("names", "Full Name"),
    "start_time": place("names", "Start time"),
    "completion_time": place("names", "Completion time"),
    "last_modified_time": place("names", "Last modified time"),
    "highschool_name": place("names", "Highschool Name"),
    "citizenship": place("names", "Citizenship"),
    "grade": place("names", "Grade"),
    "commitment_per_week": place(
        "names", "How much time do you plan to commit per week?"
    ),
    "telegram_username": place("names", "Telegram user name (@your user name)?"),
    "where_heard": place("names", "Where did you hear about this program?"),
}
SCORE_ROLES = {
    "email": place("lowered", "email address", "email"),
    "user_name": place("lowered", "user name", "user-name"),
    "name": place("lowered", "name"),
    "cohort": place("lowered", "cohort"),
    "quiz_score": place("lowered", "quiz score"),
    "quiz_pct": place("lowered", "quiz percentage"),
    "ka_score": place("lowered", "khan acadmy score", "khan academy score", "ka score"),
    "learning_minutes": place("lowered", "learning minutes"),
}
_SNAKE = "list_transform(lowered, lambda name: replace(name, ' ', '_'))"
ACTIVITY_ROLES = {
    "learner": place(_SNAKE, "student", "learner", "email", "name"),
    **{counter: place(_SNAKE, counter) for counter in COUNTERS},
}
FEEDBACK_ROLES = {
    "form_id": place("names", "ID"),
    "respondent": place("names", "Email", "Name"),
    "sentiment_label": place("names", "sentiment_label", "Sentiment", "sentiment"),
    "sentiment_score": place("names", "sentiment_score", "Sentiment score"),
    "model_version": place("names", "model_version"),
    "rating": find_header_position(
        "contains(name, 'rating') AND NOT contains(name, 'rating2')"
    ),
    "rating2": find_header_position(
        "contains(name, 'rating2') OR contains(name, 'recommendation')"
    ),
}


def _select_role_columns(roles: dict[str, str], condition: str) -> str:
    cells = ", ".join(f"cells[{at}] AS {role}" for role, at in roles.items())
    return f"(SELECT *, {cells} FROM {ROWS} WHERE {condition})"


FORM_ROWS = _select_role_columns(FORM_ROLES, IS_FORM)
SCORE_ROWS = _select_role_columns(SCORE_ROLES, IS_SCORE_SHEET)
ACTIVITY_ROWS = _select_role_columns(ACTIVITY_ROLES, IS_ACTIVITY)
FEEDBACK_ROWS = _select_role_columns(FEEDBACK_ROLES, IS_FEEDBACK)

# The history tables with NaN and infinity as null.
HISTORY = {
    "registrations": f"(SELECT * REPLACE ({finite_or_null('gpa_4_scale')} AS gpa_4_scale) FROM registrations)",
    "scores_raw": f"(SELECT * REPLACE ({expand_template(finite_or_null('@') + ' AS @', MEASURES)}) FROM scores_raw)",
    "ka_activity": "ka_activity",
    "feedback": f"(SELECT * REPLACE ({finite_or_null('sentiment_score')} AS sentiment_score) FROM feedback)",
}
SCORES = HISTORY["scores_raw"]
LATEST_SCORE_FIRST = expand_template(
    "@ DESC NULLS LAST", ("ingestion_time", "source_file", *MEASURES)
)
HAS_MEASURE = f"coalesce({expand_template('@', MEASURES)}) IS NOT NULL"
