"""The results of ``rollbook.plans.star`` in DuckDB SQL."""

from __future__ import annotations

from rollbook.plans import common_sql as sql
from rollbook.plans.common_sql import (
    FIRST_RUN,
    FOLDER_COHORT,
    expand_template,
    filled,
    normalize_text,
    union,
    utc_date,
)
from rollbook.plans.ingestion_sql import INGEST_REGISTRATIONS
from rollbook.plans.matching_sql import LINK_LEARNER_ALIASES, RESOLVE_LEARNERS

FIELDS = """(SELECT field_id::BIGINT AS field_id, field_name FROM (VALUES (1, 'Engineering Basics'),
    (2, 'SE Basics'), (3, 'Medicine Basics'), (4, 'Law Basics'), (99, 'Other'))
    AS fields(field_id, field_name))"""

_FIRST_RUN_REGISTRATIONS = (
    f"(SELECT * FROM registrations WHERE ingestion_time < {FIRST_RUN})"
)
_LAST_RUN = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_PROCESSED_REGISTRATIONS = (
    f"(SELECT * FROM registrations WHERE ingestion_time <= {_LAST_RUN})"
)
_LEARNER_IDS = f"(SELECT learner_identifier, learner_id FROM ({RESOLVE_LEARNERS}))"


def _dim_date_sql(registrations: str) -> str:
    return f"""
    SELECT date_id, year(date_id) AS year, month(date_id) AS month, day(date_id) AS day,
        week(date_id) AS week, quarter(date_id) AS quarter, dayofweek(date_id) + 1 AS day_of_week,
        isodow(date_id) > 5 AS is_weekend
    FROM (
        SELECT DATE '2020-01-01' + unnest(range(today - DATE '2020-01-01' + 1))::INTEGER AS date_id
        FROM (SELECT {utc_date("max(ingestion_time)")} AS today FROM {registrations}))"""


def _dim_cohort_sql(registrations: str) -> str:
    return f"""
    SELECT cohort_id,
        CASE WHEN cohort_id IN ('2024-11', '2025-05', '2025-07', '2025-09')
            THEN strftime(start_date, '%B %Y') ELSE 'Cohort ' || cohort_id END AS cohort_name,
        start_date, (start_date + INTERVAL 2 MONTH)::DATE AS end_date
    FROM (
        SELECT DISTINCT cohort_name AS cohort_id,
            ({sql.month("cohort_name")} || '-01')::DATE AS start_date
        FROM {registrations} WHERE cohort_name <> 'Unknown')"""


def _dim_institution_sql(registrations: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY min(ingestion_time) >= {FIRST_RUN}, institution_name)
        AS institution_id, institution_name
    FROM (SELECT {filled("highschool_name")} AS institution_name, ingestion_time FROM {registrations})
    WHERE institution_name IS NOT NULL
    GROUP BY institution_name"""


def _dim_learner_sql(registrations: str) -> str:
    return f"""
    SELECT learner_id, {utc_date("min(coalesce(start_time, ingestion_time))")} AS first_seen_date,
        max(cohort_name) FILTER (cohort_name <> 'Unknown') AS latest_cohort_id,
        count(*) AS registration_count
    FROM {registrations} GROUP BY learner_id"""


def _bridge_sql(registrations: str) -> str:
    return f"""
    SELECT DISTINCT learner_id, field_id, cohort_name AS cohort_id, 'registration' AS source
    FROM {registrations} JOIN {FIELDS}
        ON {normalize_text("replace(program_selection, '_', ' ')")} = lower(field_name)
    WHERE cohort_name <> 'Unknown'"""


DIM_DATE = _dim_date_sql("registrations")
DIM_COHORT = _dim_cohort_sql("registrations")
DIM_INSTITUTION = _dim_institution_sql("registrations")
DIM_LEARNER = _dim_learner_sql("registrations")
BRIDGE_LEARNER_FIELD = _bridge_sql("registrations")

_STAR_SQL_BUILDERS = {
    "dim_date": _dim_date_sql,
    "dim_field": lambda _: FIELDS,
    "dim_learning_provider": lambda _: "SELECT 'Khan Academy'",
    "dim_cohort": _dim_cohort_sql,
    "dim_institution": _dim_institution_sql,
    "dim_learner": _dim_learner_sql,
    "bridge_learner_field": _bridge_sql,
}

BACKFILL_GOLD = union(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM ({build_sql(_FIRST_RUN_REGISTRATIONS)})) AS first_rows,
        (SELECT count(*) FROM ({build_sql("registrations")})) AS final_rows,
        0::BIGINT AS repeat_changes"""
    for table, build_sql in _STAR_SQL_BUILDERS.items()
)

INCREMENTAL_GOLD = f"""
WITH added AS (({BRIDGE_LEARNER_FIELD}) EXCEPT ({_bridge_sql(_PROCESSED_REGISTRATIONS)}))
SELECT learner_id,
    CASE WHEN learner_id IN (SELECT learner_id FROM {_PROCESSED_REGISTRATIONS}) THEN 'update' ELSE 'insert' END
        AS change_type,
    first_seen_date, latest_cohort_id, registration_count,
    (SELECT count(*) FROM added WHERE added.learner_id = learners.learner_id) AS new_enrollments
FROM ({DIM_LEARNER}) AS learners
WHERE learner_id IN (SELECT learner_id FROM registrations WHERE ingestion_time > {_LAST_RUN})
"""

_WITH_NEW_FORMS = f"""(
    SELECT learner_id, program_selection, cohort_name FROM registrations
    UNION ALL SELECT learner_id, program_selection, cohort_name FROM ({INGEST_REGISTRATIONS}))"""

EXPORTS_TO_ENROLLMENT = f"""
WITH everything AS MATERIALIZED {_WITH_NEW_FORMS}
SELECT cohort_id, field_name, cohort_name, count(earlier.source) AS learners_before,
    count(*) AS learners_after
FROM ({_bridge_sql("everything")})
LEFT JOIN ({BRIDGE_LEARNER_FIELD}) AS earlier USING (learner_id, field_id, cohort_id)
JOIN {FIELDS} USING (field_id)
JOIN ({_dim_cohort_sql("everything")}) USING (cohort_id)
GROUP BY ALL
"""

_SCORES_WITH_KEYS = f"""(
    SELECT *, unnest(CASE field WHEN 'Engineering' THEN [1] WHEN 'SE' THEN [2] WHEN 'Medicine' THEN [3]
        WHEN 'Law' THEN [4] WHEN 'Both' THEN [1, 3] ELSE [99] END)::BIGINT AS field_id
    FROM (SELECT *, {FOLDER_COHORT} AS cohort_id FROM {sql.SCORES})
    JOIN {_LEARNER_IDS} USING (learner_identifier)
    WHERE learner_id IS NOT NULL AND cohort_id IS NOT NULL)"""

EXPAND_BOTH = f"""
SELECT learner_id, field_id, cohort_id, coalesce(source, 'scores') AS source
FROM ({BRIDGE_LEARNER_FIELD})
FULL JOIN (SELECT DISTINCT learner_id, field_id, cohort_id FROM {_SCORES_WITH_KEYS})
    USING (learner_id, field_id, cohort_id)
"""

FACT_SCORES = f"""
SELECT learner_id, cohort_id, field_id, {expand_template("@", sql.MEASURES)}, source_file
FROM {_SCORES_WITH_KEYS}
WHERE {sql.HAS_MEASURE}
QUALIFY row_number() OVER (
    PARTITION BY learner_id, cohort_id, field_id ORDER BY {sql.LATEST_SCORE_FIRST}) = 1
"""

FACT_ENGAGEMENT = f"""
SELECT learner_id, cohort_id, provider AS provider_id,
    CASE WHEN provider = 'khan_academy' THEN 1::BIGINT END AS provider_key,
    {expand_template(sql.total("@") + " AS @", sql.COUNTERS)}, count(DISTINCT source_file) AS exports
FROM (
    SELECT DISTINCT * EXCLUDE (ingestion_time), coalesce({FOLDER_COHORT}, 'Unknown') AS cohort_id,
        replace({normalize_text("provider_id")}, ' ', '_') AS provider
    FROM ka_activity)
JOIN {_LEARNER_IDS} USING (learner_identifier)
WHERE learner_id IS NOT NULL
GROUP BY learner_id, cohort_id, provider
"""

FACT_FEEDBACK = f"""
SELECT source_file, feedback_id, learner_id, {FOLDER_COHORT} AS cohort_id, field_id, feedback_type,
    CASE {normalize_text("sentiment_label")} WHEN 'positive' THEN 'Positive' WHEN 'neutral' THEN 'Neutral'
        WHEN 'negative' THEN 'Negative' END AS sentiment_label,
    sentiment_score, model_version
FROM (SELECT DISTINCT * EXCLUDE (ingestion_time) FROM {sql.HISTORY["feedback"]})
LEFT JOIN {_LEARNER_IDS} USING (learner_identifier)
JOIN {FIELDS} ON replace({sql.PROGRAM}, '_', ' ') = field_name
"""

_ALIAS_LEARNER_IDS = f"""(
    WITH linked AS ({LINK_LEARNER_ALIASES})
    SELECT learner_identifier,
        if(match_type = 'none', coalesce(email.learner_id, login.learner_id), typed.learner_id) AS learner_id
    FROM ({RESOLVE_LEARNERS}) AS typed
    LEFT JOIN linked AS email ON email.alias = 'email:' || {normalize_text("learner_identifier")}
    LEFT JOIN linked AS login ON login.alias = 'user:' || {normalize_text("learner_identifier")})"""
_MINUTES = f"""
    SELECT learner_id, cohort_id, sum(total_learning_minutes)::BIGINT AS spent
    FROM ({FACT_ENGAGEMENT}) GROUP BY ALL"""

ALIASES_TO_FACTS = f"""
SELECT learner_id, cohort_id, field_id, {expand_template("wider.@", (*sql.MEASURES, "source_file"))},
    wider.source_file IS NOT NULL AND earlier.source_file IS NULL AS score_added,
    minutes_now.spent AS activity_minutes, minutes_before.spent AS activity_minutes_before
FROM ({FACT_SCORES.replace(_LEARNER_IDS, _ALIAS_LEARNER_IDS)}) AS wider
LEFT JOIN ({FACT_SCORES}) AS earlier USING (learner_id, cohort_id, field_id)
FULL JOIN ({_MINUTES.replace(_LEARNER_IDS, _ALIAS_LEARNER_IDS)}) AS minutes_now USING (learner_id, cohort_id)
LEFT JOIN ({_MINUTES}) AS minutes_before USING (learner_id, cohort_id)
"""

_MIGRATED = f"""(
    SELECT coalesce(sha256({normalize_text("email_canonical")}), learner_id) AS learner_id, start_time, ingestion_time,
        cohort_name
    FROM registrations LEFT JOIN secure_id_map USING (learner_id))"""

MIGRATE_LEARNER_IDS = f"""
SELECT old_learner_id, learner_id, count(*) OVER merged AS merged_rows,
    min(created_at) OVER merged AS created_at, max(updated_at) OVER merged AS updated_at,
    first_value(source_file) OVER (merged ORDER BY updated_at DESC, old_learner_id) AS source_file,
    first_seen_date, coalesce(registration_count, 0) AS registration_count
FROM (
    SELECT * REPLACE (sha256({normalize_text("email_canonical")}) AS learner_id), learner_id AS old_learner_id
    FROM secure_id_map)
LEFT JOIN ({_dim_learner_sql(_MIGRATED)}) USING (learner_id)
WINDOW merged AS (PARTITION BY learner_id)
"""

STANDARDIZE_LEARNER_ATTRIBUTES = rf"""
WITH answers AS (
    SELECT learner_id, coalesce(start_time, ingestion_time) AS given_at, {filled("grade")} AS grade,
        {filled("citizenship")} AS spelling,
        nullif(regexp_replace(lower(citizenship), '[^\pL\p{{Nd}}]', '', 'g'), '') AS plain
    FROM registrations),
terms AS (
    SELECT plain, spelling AS term FROM answers
    WHERE plain IN (SELECT plain FROM answers GROUP BY plain HAVING count(DISTINCT learner_id) >= 5)
    GROUP BY plain, spelling
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(DISTINCT learner_id) DESC, spelling) = 1),
latest AS (
    SELECT learner_id, count(DISTINCT plain) AS citizenships_given,
        first(plain ORDER BY given_at DESC, spelling) FILTER (plain IS NOT NULL) AS answer,
        regexp_extract(first(grade ORDER BY given_at DESC, grade) FILTER (grade IS NOT NULL), '\d+') AS digits
    FROM answers GROUP BY learner_id)
SELECT learner_id, CASE WHEN answer IS NOT NULL THEN coalesce(term, 'Other') END AS citizenship,
    citizenships_given,
    CASE WHEN digits IN ('9', '10', '11', '12') THEN digits WHEN digits IS NOT NULL THEN 'other' END
        AS grade_band
FROM latest LEFT JOIN terms ON plain = answer
"""


def _ranked_scores_sql(score_expr: str) -> str:
    return f"""
    SELECT learner_id, cohort_id, field_id, ka_relative_to_top,
        (ka_relative_to_top + quiz_pct) / 2 AS total_points,
        rank() OVER (PARTITION BY cohort_id, field_id ORDER BY total_points DESC NULLS LAST)
            AS score_rank
    FROM (
        SELECT *, (100 * ({score_expr}))
            / nullif(max({score_expr}) OVER (PARTITION BY cohort_id, field_id), 0) AS ka_relative_to_top
        FROM ({FACT_SCORES}))"""


SCORES_V1 = _ranked_scores_sql("ka_score")

COMPARE_SCORE_VERSIONS = f"""
SELECT cohort_id, field_id, count(*) AS learners,
    count(*) FILTER (v1.score_rank <> v2.score_rank) AS rank_changes,
    max(abs(v1.score_rank - v2.score_rank)) AS max_rank_shift,
    avg(v2.total_points - v1.total_points) AS mean_points_change
FROM ({SCORES_V1}) AS v1
JOIN ({_ranked_scores_sql("ka_score + 0.5 * coalesce(learning_minutes, 0)")}) AS v2
    USING (learner_id, cohort_id, field_id)
GROUP BY cohort_id, field_id
"""

ENGAGEMENT_V1 = f"""
WITH ratios AS (
    SELECT learner_id, cohort_id, provider_id,
        CASE WHEN skills_worked_on > 0 THEN (proficient + mastered) / skills_worked_on END AS completion,
        CASE WHEN skills_worked_on > 0 THEN skills_leveled_up / skills_worked_on END AS improvement,
        CASE WHEN total_learning_minutes > 0 THEN skills_leveled_up / total_learning_minutes END AS pace
    FROM ({FACT_ENGAGEMENT}))
SELECT learner_id, cohort_id, provider_id, completion, improvement,
    CASE WHEN best > 0 THEN pace / best END AS efficiency,
    list_avg([completion, improvement, efficiency]) AS engagement_score
FROM (SELECT *, max(pace) OVER (PARTITION BY cohort_id, provider_id) AS best FROM ratios)
"""
