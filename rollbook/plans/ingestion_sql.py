"""The results of ``rollbook.plans.ingestion`` in DuckDB SQL."""

from __future__ import annotations

from rollbook.plans import cleaning_sql
from rollbook.plans import common_sql as sql
from rollbook.plans.common_sql import (
    FILES,
    PENDING,
    expand_template,
    filled,
    normalize_text,
    strip,
    union,
)

CREATE_TABLES = union(
    [
        """SELECT 'secure_id_map' AS table_name, 'secure_core' AS table_namespace,
            count(*) AS row_count FROM secure_id_map""",
        *(
            f"SELECT '{table}', 'silver_trainings', count(*) FROM {table}"
            for table in (*sql.SILVER, "run_log")
        ),
        *(f"""SELECT '{loader}_rejects', 'silver_trainings', count(*)
            FROM rejects WHERE loader = '{loader}'""" for loader in sql.LOADERS),
        """SELECT unnest(['dim_date', 'dim_field', 'dim_learning_provider', 'dim_cohort',
            'dim_institution', 'dim_learner', 'bridge_learner_field']), 'gold_trainings', 0""",
    ]
)

ROUTE_FILES = f"""
WITH routed AS (
    SELECT source_file, 'registrations' AS loader FROM bronze_files WHERE {sql.IS_FORM}
    UNION ALL SELECT source_file, 'scores' FROM bronze_files WHERE {sql.IN_SCORES}
    UNION ALL SELECT source_file, 'ka_activity' FROM bronze_files WHERE {sql.IS_ACTIVITY}
    UNION ALL SELECT source_file, 'feedback' FROM bronze_files WHERE {sql.IS_FEEDBACK})
SELECT source_file, coalesce(routed.loader, 'none') AS loader, CASE
    WHEN routed.loader IS NULL THEN 'ignore'
    WHEN NOT ({PENDING}) THEN 'already_loaded'
    WHEN routed.loader = 'scores' AND {sql.HAS_ACTIVITY_HINT} THEN 'skip'
    ELSE 'load' END AS action
FROM bronze_files LEFT JOIN routed USING (source_file)
"""


def _select_resolved_columns(
    loader: str, kind: str, roles: dict[str, str], accept_condition: str
) -> str:
    return f"""
    SELECT source_file, '{loader}' AS loader, column_role, (place - 1)::INTEGER AS header_position,
        names[place] AS header_name, {accept_condition} AS accepted
    FROM (
        SELECT *, unnest({list(roles)}) AS column_role, unnest([{", ".join(roles.values())}]) AS place
        FROM {FILES} WHERE {kind} AND names IS NOT NULL)"""


RESOLVE_COLUMNS = union(
    [
        _select_resolved_columns(
            "registrations", sql.IS_FORM, sql.FORM_ROLES, sql.FORM_ACCEPTED
        ),
        _select_resolved_columns(
            "scores", sql.IS_SCORE_SHEET, sql.SCORE_ROLES, sql.SCORES_ACCEPTED
        ),
        _select_resolved_columns(
            "ka_activity", sql.IS_ACTIVITY, sql.ACTIVITY_ROLES, sql.ACTIVITY_ACCEPTED
        ),
        _select_resolved_columns(
            "feedback", sql.IS_FEEDBACK, sql.FEEDBACK_ROLES, "true"
        ),
    ]
)

SCHEMA_DRIFT = f"""
SELECT *, CASE WHEN len(missing_columns) + len(extra_columns) = 0 THEN 'ok'
    ELSE 'schema_mismatch' END AS verdict
FROM (
    SELECT source_file, layout,
        list_sort(list_distinct(list_filter(expected_columns,
            lambda name: NOT list_contains(names, name)))) AS missing_columns,
        list_sort(list_distinct(list_filter(names,
            lambda name: NOT list_contains(expected_columns, name)))) AS extra_columns
    FROM {FILES} JOIN schema_manifest ON starts_with(source_file, path_prefix)
    WHERE names IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY source_file ORDER BY len(missing_columns) + len(extra_columns), layout) = 1
"""

_FORMS = f"""(
    SELECT *, CASE WHEN {filled("email")} IS NULL THEN 'invalid_email' END AS reject_reason
    FROM {sql.FORM_ROWS} WHERE {sql.FORM_ACCEPTED} AND {PENDING})"""


def _answer_columns(*roles: str) -> str:
    return expand_template(f"left({filled('@')}, 10000) AS @", roles)


INGEST_REGISTRATIONS = f"""
SELECT source_file, row_idx,
    program_selection || '_' || cohort_name || '_' || coalesce({filled("form_id")}, row_idx::VARCHAR)
        AS registration_id,
    sha256({normalize_text("email")}) AS learner_id,
    times.start_time, times.completion_time, times.last_modified_time,
    {_answer_columns("highschool_name", "citizenship", "commitment_per_week", "grade")},
    gpa_4_scale, {_answer_columns("telegram_username")},
    {cleaning_sql.HEARD_CATEGORY} AS where_heard_category,
    left({filled("linkedin_follow")}, 10) AS linkedin_follow, program_selection, cohort_name
FROM (SELECT *, {cleaning_sql.HEARD_ANSWER} AS answer FROM {_FORMS} WHERE reject_reason IS NULL)
JOIN ({cleaning_sql.NORMALIZE_FORM_TIMES}) AS times USING (source_file, row_idx)
JOIN ({cleaning_sql.NORMALIZE_GPA}) USING (source_file, row_idx)
JOIN ({cleaning_sql.REGISTRATION_FILE_FACTS}) USING (source_file)
"""

_SCORES = f"""(
    WITH parsed AS (
        SELECT source_file, row_idx, names, cells,
            coalesce({expand_template(filled("@"), ("email", "user_name", "name"))}) AS identifier,
            coalesce({strip("cohort")}, '') AS label,
            {expand_template(sql.parse_number("@") + " AS @", sql.MEASURES)}
        FROM {sql.SCORE_ROWS} WHERE {sql.SCORES_ACCEPTED} AND {PENDING}),
    labelled AS (
        SELECT *, CASE WHEN contains(label, 'Both') THEN 'Both'
            ELSE {strip("replace(label, 'Basics', '')")} END AS subject
        FROM parsed),
    hashed AS (
        SELECT *, sha256(concat_ws('|', identifier, label, subject,
            {expand_template("coalesce(@::VARCHAR, 'None')", ("quiz_score", "ka_score", "learning_minutes"))}))
            AS row_hash
        FROM labelled)
    SELECT *, CASE
        WHEN identifier IS NULL THEN 'incomplete'
        WHEN row_idx > min(row_idx) OVER (PARTITION BY source_file, row_hash, identifier IS NULL)
            THEN 'duplicate' END AS reject_reason
    FROM hashed)"""

INGEST_SCORES = f"""
SELECT source_file, row_idx, left(identifier, 500) AS learner_identifier, left(label, 200) AS cohort,
    left(subject, 200) AS field, {expand_template("@", sql.MEASURES)}, row_hash
FROM {_SCORES} WHERE reject_reason IS NULL
"""

_ACTIVITY = f"""(
    SELECT *, CASE WHEN identifier IS NULL THEN 'incomplete' END AS reject_reason
    FROM (SELECT *, {filled("coalesce(learner, cells[1])")} AS identifier
        FROM {sql.ACTIVITY_ROWS} WHERE {sql.ACTIVITY_ACCEPTED} AND {PENDING}))"""
_COUNTER = sql.parse_decimal(f"replace({strip('@')}, ',', '')")

INGEST_ACTIVITY = f"""
SELECT source_file, row_idx, left(identifier, 500) AS learner_identifier,
    'khan_academy' AS provider_id,
    {expand_template(f"coalesce(TRY_CAST(trunc({_COUNTER}) AS BIGINT), 0) AS @", sql.COUNTERS)}
FROM {_ACTIVITY} WHERE reject_reason IS NULL
"""

INGEST_FEEDBACK = f"""
WITH texts AS (
    SELECT source_file, row_idx,
        left(string_agg({filled("cell")}, chr(10) ORDER BY place), 100000) AS feedback_text
    FROM (SELECT * RENAME (name AS question) FROM {sql.CELLS} WHERE {sql.IS_FEEDBACK})
    WHERE question NOT IN ('ID', 'Start time', 'Completion time', 'Email', 'Name', 'Last modified time')
        AND place IS DISTINCT FROM {sql.FEEDBACK_ROLES["rating"]}
        AND place IS DISTINCT FROM {sql.FEEDBACK_ROLES["rating2"]}
    GROUP BY source_file, row_idx)
SELECT source_file, row_idx,
    left(coalesce({filled("form_id")}, source_file || '_' || row_idx), 500) AS feedback_id,
    left(coalesce({filled("respondent")}, 'anonymous'), 500) AS learner_identifier,
    CASE WHEN contains({sql.FILE_NAME}, 'mentor') THEN 'mentor'
        WHEN regexp_matches({sql.FILE_NAME}, 'trainee|anonymous_rating') THEN 'trainee'
        ELSE 'expert' END AS feedback_type,
    {expand_template(f"left({strip('@')}, 10000) AS @", ("rating", "rating2"))}, feedback_text,
    left({strip("sentiment_label")}, 10000) AS sentiment_label,
    {sql.parse_decimal(strip("sentiment_score"))} AS sentiment_score,
    left({strip("model_version")}, 10000) AS model_version
FROM {sql.FEEDBACK_ROWS} LEFT JOIN texts USING (source_file, row_idx)
WHERE {PENDING}
"""

UPSERT_IDENTITY_MAP = f"""
WITH winners AS (
    SELECT sha256({normalize_text("email")}) AS learner_id, {normalize_text("email")} AS address,
        coalesce(left({strip("full_name")}, 10000), '') AS new_name, source_file AS new_file
    FROM {_FORMS} WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY address ORDER BY arrived_at DESC, source_file DESC, row_idx) = 1)
SELECT learner_id, coalesce(email_canonical, address) AS email_canonical,
    coalesce(new_name, full_name_raw) AS full_name_raw,
    coalesce(created_at, {sql.RUN_TIME}) AS created_at,
    CASE WHEN address IS NULL THEN updated_at ELSE {sql.RUN_TIME} END AS updated_at,
    coalesce(new_file, source_file) AS source_file
FROM secure_id_map FULL JOIN winners USING (learner_id)
"""

_FEEDBACK = (
    f"(SELECT *, NULL AS reject_reason FROM {sql.FEEDBACK_ROWS} WHERE {PENDING})"
)
_SCREENED_ROWS = union(
    f"SELECT source_file, '{loader}' AS loader, row_idx, reject_reason, names, cells FROM {relation}"
    for loader, relation in zip(sql.LOADERS, (_FORMS, _SCORES, _ACTIVITY, _FEEDBACK))
)

QUARANTINE_ROWS = f"""
WITH members AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_file, loader, row_idx, names[place] ORDER BY place) - 1 AS earlier
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS place
        FROM ({_SCREENED_ROWS}) WHERE reject_reason IS NOT NULL))
SELECT source_file, loader, row_idx, reject_reason, left('{{' || string_agg(
        to_json(if(earlier = 0, names[place], list_filter(
            list_transform(range(1, len(names) + 1), lambda number: names[place] || '.' || number),
            lambda name: NOT list_contains(names, name))[earlier]))::VARCHAR || ':'
            || coalesce(to_json(cells[place])::VARCHAR, 'null'),
        ',' ORDER BY place) || '}}', 100000) AS raw_row
FROM members
GROUP BY source_file, loader, row_idx, reject_reason
UNION ALL
SELECT source_file, loader, -1, 'parse_error', json_object('error', read_error)::VARCHAR
FROM ({ROUTE_FILES}) JOIN bronze_files USING (source_file)
WHERE action = 'load' AND header IS NULL
"""

_OUTCOMES = f"""(
    WITH counts AS (
        SELECT source_file, loader, count(*) - count(reject_reason) AS kept,
            count(reject_reason) AS rejected,
            min(row_idx) FILTER (reject_reason IS NULL) AS first_kept
        FROM ({_SCREENED_ROWS}) GROUP BY ALL),
    explained AS (
        SELECT *, CASE
            WHEN action = 'skip' THEN 'skipped_non_scores_file_routed_to_ka_activity'
            WHEN names IS NULL THEN 'parse_error'
            WHEN loader = 'registrations' AND NOT {sql.FORM_ACCEPTED} THEN 'missing_email_column'
            WHEN loader = 'scores' AND NOT {sql.SCORES_ACCEPTED} THEN 'unsupported_scores_schema'
            WHEN loader = 'ka_activity' AND NOT {sql.ACTIVITY_ACCEPTED}
                THEN 'unsupported_ka_activity_schema' END AS message
        FROM ({ROUTE_FILES}) JOIN {FILES} USING (source_file)
        LEFT JOIN counts USING (source_file, loader)
        LEFT JOIN (SELECT source_file, count(*) AS size FROM bronze_rows GROUP BY ALL)
            USING (source_file)
        WHERE action IN ('load', 'skip'))
    SELECT source_file, loader, source_file || '_20260701000000' AS run_id,
        CASE WHEN message IN ('parse_error', 'missing_email_column') THEN 'FAILED'
            WHEN message IS NOT NULL THEN 'SKIPPED'
            WHEN rejected > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status,
        coalesce(kept, 0) AS row_count,
        coalesce(CASE WHEN message = 'missing_email_column' THEN size ELSE rejected END, 0)
            AS error_count,
        message, first_kept
    FROM explained)"""

LOG_FILE_RUNS = f"SELECT * EXCLUDE (first_kept) FROM {_OUTCOMES}"

DRY_RUN = f"""
SELECT loader, status, count(*) AS files, sum(row_count)::BIGINT AS rows_to_insert,
    sum(error_count)::BIGINT AS errors, min(source_file) FILTER (row_count > 0) AS first_file,
    arg_min(first_kept, source_file) FILTER (row_count > 0) AS first_row_idx
FROM {_OUTCOMES}
GROUP BY loader, status
"""

_SILVER_AFTER_LOAD = union(
    f"SELECT '{table}' AS table_name, source_file FROM {relation}"
    for table, ingest_query in zip(
        sql.SILVER,
        (INGEST_REGISTRATIONS, INGEST_SCORES, INGEST_ACTIVITY, INGEST_FEEDBACK),
    )
    for relation in (table, f"({ingest_query})")
)

RESUME_STOPPED_LOAD = f"""
SELECT table_name, source_file, count(*) AS row_count FROM ({_SILVER_AFTER_LOAD}) GROUP BY ALL
"""

NEW_SILVER_ROWS = dict(
    zip(
        sql.SILVER,
        (INGEST_REGISTRATIONS, INGEST_SCORES, INGEST_ACTIVITY, INGEST_FEEDBACK),
    )
)


def _learners_by_file(tables) -> str:
    return union(f"""SELECT source_file, '{loader}' AS loader, count(*) AS row_total,
            list(DISTINCT {"learner_id" if loader == "registrations" else "learner_identifier"}) AS learners
        FROM {table} GROUP BY ALL""" for loader, table in zip(sql.LOADERS, tables))


def _count_learners_only_in(left_alias: str, right_alias: str) -> str:
    intersection = (
        f"list_intersect({left_alias}.learners, coalesce({right_alias}.learners, []))"
    )
    return (
        f"coalesce(list_count({left_alias}.learners) - list_count({intersection}), 0)"
    )


# The as_if_pending CTE shadows run_log with an empty relation so that every file counts as pending.
REPLACE_RESENT_FILES = f"""
WITH as_if_pending AS (
    WITH run_log AS (SELECT '' AS source_file, '' AS status WHERE false)
    SELECT *, {sql.LOADED} AS loads FROM ({LOG_FILE_RUNS})
    LEFT JOIN ({_learners_by_file(f"({query})" for query in NEW_SILVER_ROWS.values())})
        USING (source_file, loader))
SELECT source_file, loader, status, coalesce(earlier.row_total, 0) AS rows_before,
    if(loads, row_count, rows_before) AS rows_after, coalesce(rejected, 0) AS rejects_before,
    if(loads, error_count, rejects_before) AS rejects_after,
    if(loads, {_count_learners_only_in("as_if_pending", "earlier")}, 0) AS learners_added,
    if(loads, {_count_learners_only_in("earlier", "as_if_pending")}, 0) AS learners_removed
FROM as_if_pending
JOIN bronze_files USING (source_file)
JOIN (SELECT source_file, max(logged_at) AS loaded_at FROM run_log WHERE {sql.LOADED} GROUP BY ALL)
    USING (source_file)
LEFT JOIN ({_learners_by_file(sql.SILVER)}) AS earlier USING (source_file, loader)
LEFT JOIN (SELECT source_file, loader, count(*) AS rejected FROM rejects GROUP BY ALL)
    USING (source_file, loader)
WHERE arrived_at > loaded_at
"""
