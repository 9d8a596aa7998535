"""The results of ``rollbook.plans.audit`` in DuckDB SQL."""

from __future__ import annotations

from rollbook.plans.common_sql import (
    LOADED,
    LOADERS,
    RUN_TIME,
    SILVER,
    expand_template,
    filled,
    normalize_text,
    total,
    union,
)

_LOADED_TABLES = (*SILVER, "marketing_metrics")

_COUNT_QUERIES = [
    *(
        f"SELECT '{table}' AS tbl, count(*) AS cnt FROM {table}"
        for table in (*_LOADED_TABLES, "secure_id_map", "run_log")
    ),
    *(
        f"SELECT '{loader}_rejects', count(*) FROM rejects WHERE loader = '{loader}'"
        for loader in LOADERS
    ),
]

TABLE_CENSUS = f"SELECT * FROM ({union(_COUNT_QUERIES)}) ORDER BY tbl"

ROWS_PER_FILE = union(
    f"SELECT '{table}' AS table_name, source_file, count(*) AS row_count FROM {table} GROUP BY ALL"
    for table in _LOADED_TABLES
)

RECONCILE_ROWS_PER_FILE = f"""
WITH figures AS (
    SELECT source_file, {expand_template("coalesce(@, 0)::BIGINT AS @",
        ("stored_rows", "stored_rejects", "loads", "logged_rows", "logged_errors"))}
    FROM (SELECT source_file, sum(row_count) AS stored_rows FROM ({ROWS_PER_FILE}) GROUP BY ALL)
    FULL JOIN (
        SELECT source_file, count(*) FILTER (reject_reason <> 'parse_error') AS stored_rejects
        FROM rejects GROUP BY ALL) USING (source_file)
    FULL JOIN (
        SELECT source_file, count(*) FILTER ({LOADED}) AS loads,
            sum(row_count) FILTER ({LOADED}) AS logged_rows,
            sum(error_count) FILTER ({LOADED}) AS logged_errors
        FROM (SELECT DISTINCT * FROM run_log) GROUP BY ALL) USING (source_file))
SELECT *, CASE
    WHEN loads = 0 AND (stored_rows > 0 OR stored_rejects > 0) THEN 'unlogged'
    WHEN loads = 0 THEN 'not_loaded'
    WHEN stored_rows <> logged_rows OR stored_rejects <> logged_errors THEN 'mismatch'
    WHEN loads > 1 THEN 'reloaded'
    ELSE 'ok' END AS verdict
FROM figures WHERE source_file IS NOT NULL
"""

REJECT_BREAKDOWN = """
SELECT loader, source_file, reject_reason, count(*) AS n, max(ingestion_time) AS last_rejected_at
FROM rejects GROUP BY ALL ORDER BY source_file NULLS FIRST, n DESC
"""

_NEWEST_RUN_FIRST = expand_template(
    "@ DESC NULLS LAST",
    ("logged_at", "status", "run_id", "row_count", "error_count", "message"),
)

LAST_RUN = f"""
SELECT source_file, run_id, status, row_count, error_count, message, logged_at
FROM run_log
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY {_NEWEST_RUN_FIRST}) = 1
"""

RECENT_ROWS = union(
    f"""SELECT '{table}' AS table_name,
        (row_number() OVER (ORDER BY {time_col} DESC, source_file NULLS LAST, {detail_col}))::INTEGER AS place,
        {time_col} AS recorded_at, source_file, {detail_col} AS detail
    FROM {table} QUALIFY place <= 10"""
    for table, time_col, detail_col in (
        ("run_log", "logged_at", "status"),
        ("rejects", "ingestion_time", "reject_reason"),
        ("registrations", "ingestion_time", "registration_id"),
        ("scores_raw", "ingestion_time", "learner_identifier"),
        ("ka_activity", "ingestion_time", "learner_identifier"),
        ("feedback", "ingestion_time", "feedback_id"),
    )
)

FAILED_RUNS = f"""
SELECT run_id, source_file, message, logged_at, {filled("split_part(message, ':', 1)")} AS cause,
    (SELECT min(later.logged_at) FROM run_log AS later
        WHERE later.{LOADED} AND later.source_file = failed.source_file
            AND later.logged_at > failed.logged_at) AS recovered_at
FROM (SELECT DISTINCT * FROM run_log WHERE status = 'FAILED') AS failed
ORDER BY logged_at DESC
"""

LOAD_HEALTH = f"""
SELECT split_part(source_file, '/', 1) AS area, count(*) AS runs,
    count(DISTINCT source_file) AS files, count(*) FILTER (status = 'FAILED') AS failed_runs,
    {total("error_count")} AS error_rows,
    count(DISTINCT source_file) FILTER (status = 'FAILED' AND NOT ever_loaded) AS unrecovered_files,
    max(logged_at) AS last_run_at, last(status ORDER BY logged_at, status) AS last_status,
    max(logged_at) FILTER ({LOADED}) AS last_loaded_at,
    (epoch_us({RUN_TIME}) - epoch_us(last_loaded_at)) / 3600000000 AS hours_stale
FROM (SELECT *, bool_or({LOADED}) OVER (PARTITION BY source_file) AS ever_loaded
    FROM (SELECT DISTINCT * FROM run_log))
GROUP BY area
"""

IDENTITY_INTEGRITY = f"""
WITH mapped AS (SELECT *, {normalize_text("email_canonical")} AS canonical FROM secure_id_map),
findings AS (
    SELECT learner_id, 'not_canonical' AS finding FROM mapped WHERE email_canonical <> canonical
    UNION SELECT learner_id, 'hash_mismatch' FROM mapped WHERE learner_id <> sha256(canonical)
    UNION (SELECT learner_id, 'shared_email' FROM mapped
        QUALIFY count(*) OVER (PARTITION BY canonical) > 1)
    UNION SELECT learner_id, 'never_registered' FROM mapped ANTI JOIN registrations USING (learner_id)
    UNION SELECT learner_id, 'missing_from_map' FROM registrations ANTI JOIN mapped USING (learner_id))
SELECT learner_id, finding, count(registration_id) AS registration_rows
FROM findings LEFT JOIN registrations USING (learner_id)
GROUP BY learner_id, finding
"""


def _is_in_identity_map(column: str) -> str:
    return f"folded <> 'anonymous' AND folded IN (SELECT {normalize_text(column)} FROM secure_id_map)"


PERSONAL_DATA_AUDIT = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS filled,
        count(*) FILTER (regexp_matches({column}, '[A-Za-z0-9]@[A-Za-z0-9]')) AS with_address,
        count(*) FILTER ({_is_in_identity_map("email_canonical")}) AS known_emails,
        count(*) FILTER ({_is_in_identity_map("full_name_raw")}) AS known_names
    FROM (SELECT {column}, {normalize_text(column)} AS folded FROM {table}) WHERE folded <> ''"""
    for table, column in (
        ("registrations", "telegram_username"),
        ("registrations", "highschool_name"),
        ("scores_raw", "learner_identifier"),
        ("ka_activity", "learner_identifier"),
        ("feedback", "learner_identifier"),
        ("feedback", "feedback_text"),
        ("rejects", "raw_row"),
    )
)
