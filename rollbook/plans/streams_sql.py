"""The final tables of ``rollbook.plans.streams`` in DuckDB SQL."""

from __future__ import annotations

from rollbook.plans.common_sql import LOADED, SCORES, total, utc_date
from rollbook.plans.ingestion_sql import UPSERT_IDENTITY_MAP
from rollbook.plans.marketing_sql import LATEST_METRICS, IS_REACH_METRIC
from rollbook.plans.star_sql import DIM_LEARNER

STREAM_IDENTITY_MAP = UPSERT_IDENTITY_MAP

STREAM_DIM_LEARNER = DIM_LEARNER

STREAM_SCORE_DEDUP = f"""
SELECT DISTINCT source_file, learner_identifier, cohort, field, quiz_score, ka_score, learning_minutes
FROM {SCORES}
"""

STREAM_LOAD_HEALTH = f"""
SELECT split_part(source_file, '/', 1) AS area, {utc_date("logged_at")} AS log_date, count(*) AS runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    {total(f"CASE WHEN {LOADED} THEN row_count END")} AS loaded_rows,
    {total(f"CASE WHEN {LOADED} THEN error_count END")} AS rejected_rows,
    bool_or(status = 'FAILED') AS alert
FROM (SELECT DISTINCT * FROM run_log)
GROUP BY area, log_date
"""

STREAM_MARKETING_REACH = f"""
SELECT account_id, channel, date_trunc('week', metric_date)::DATE AS week_start,
    {total("metric_value")} AS reach, count(DISTINCT metric_date) AS days_reported
FROM {LATEST_METRICS} WHERE {IS_REACH_METRIC}
GROUP BY ALL
"""
