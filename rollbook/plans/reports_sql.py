"""The exact results of ``rollbook.plans.reports`` in DuckDB SQL."""

from __future__ import annotations

from rollbook.plans import audit_sql, ingestion_sql, marketing_sql
from rollbook.plans import common_sql as sql
from rollbook.plans import star_sql as star
from rollbook.plans.common_sql import (
    HISTORY,
    cell_by_header_ignore_case,
    filled,
    normalize_text,
    total,
)
from rollbook.plans.marketing_sql import LATEST_METRICS, IS_REACH_METRIC

ENROLLMENT_REPORT = f"""
SELECT learner_id, field_name, cohort_name, source
FROM ({star.BRIDGE_LEARNER_FIELD})
JOIN {star.FIELDS} USING (field_id) JOIN ({star.DIM_COHORT}) USING (cohort_id)
"""

LEARNER_FUNNEL = f"""
SELECT cohort_id, field_id, count(*) AS registered, count(was_active) AS active,
    count(was_scored) AS scored, count(*) FILTER (was_active AND was_scored) AS active_and_scored,
    count(responded) AS gave_feedback, count(was_scored) / count(*) AS scored_rate
FROM ({star.BRIDGE_LEARNER_FIELD})
LEFT JOIN (SELECT DISTINCT learner_id, cohort_id, true AS was_active
    FROM ({star.FACT_ENGAGEMENT}) WHERE total_learning_minutes > 0) USING (learner_id, cohort_id)
LEFT JOIN (SELECT learner_id, cohort_id, field_id, true AS was_scored
    FROM ({star.FACT_SCORES})) USING (learner_id, cohort_id, field_id)
LEFT JOIN (SELECT DISTINCT learner_id, cohort_id, true AS responded
    FROM ({star.FACT_FEEDBACK})) USING (learner_id, cohort_id)
GROUP BY cohort_id, field_id
"""

COHORT_RETENTION = f"""
WITH bridge AS ({star.BRIDGE_LEARNER_FIELD}),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY first_cohort_id) AS starters
    FROM (SELECT learner_id, min(cohort_id) AS first_cohort_id FROM bridge GROUP BY learner_id))
SELECT first_cohort_id, cohort_id, count(DISTINCT learner_id) AS learners,
    count(DISTINCT learner_id) FILTER (had_field IS NULL) AS new_field_learners,
    count(DISTINCT learner_id) / any_value(starters) AS retention
FROM bridge JOIN firsts USING (learner_id)
LEFT JOIN (SELECT learner_id, field_id, cohort_id AS first_cohort_id, true AS had_field FROM bridge)
    USING (learner_id, field_id, first_cohort_id)
GROUP BY first_cohort_id, cohort_id
"""

COHORT_CONVERSION = f"""
WITH sheets AS (
    SELECT upper({filled(cell_by_header_ignore_case("cohort"))}) AS cohort,
        upper({filled(cell_by_header_ignore_case("training type"))}) AS training_type,
        {sql.count(cell_by_header_ignore_case("total registrations"))} AS registered,
        {sql.count(cell_by_header_ignore_case("total enrolled"))} AS enrolled
    FROM {sql.ROWS} WHERE source_file LIKE 'cohort/%')
SELECT *, total_enrolled / nullif(total_registrations, 0) AS conversion_rate,
    sum(total_enrolled) OVER (PARTITION BY cohort)
        / nullif(sum(total_registrations) OVER (PARTITION BY cohort), 0) AS cohort_conversion_rate
FROM (
    SELECT cohort, training_type, sum(registered)::BIGINT AS total_registrations,
        sum(enrolled)::BIGINT AS total_enrolled
    FROM sheets WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
"""

REGISTRATION_DEMOGRAPHICS = rf"""
SELECT cohort_id, grade_band, heard, count(*) AS submissions, count(DISTINCT learner_id) AS learners,
    avg(gpa_4_scale) FILTER (gpa_4_scale BETWEEN 0 AND 4) AS mean_gpa,
    avg(CASE {normalize_text("linkedin_follow")} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) AS follow_rate
FROM (
    SELECT *, coalesce(cohort_name, 'Unknown') AS cohort_id,
        coalesce(where_heard_category, 'other') AS heard,
        CASE WHEN regexp_extract(grade, '\d+') IN ('9', '10', '11', '12')
            THEN regexp_extract(grade, '\d+') ELSE 'other' END AS grade_band
    FROM registrations)
GROUP BY CUBE (cohort_id, grade_band, heard)
"""

INSTITUTION_PERFORMANCE = f"""
WITH schools AS (
    SELECT learner_id, {filled("highschool_name")} AS institution_name
    FROM registrations WHERE institution_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY learner_id
        ORDER BY coalesce(start_time, ingestion_time) DESC, institution_name) = 1)
SELECT institution_name, count(DISTINCT learner_id) AS learners,
    count(DISTINCT learner_id) FILTER (total_points IS NOT NULL) AS scored_learners,
    count(DISTINCT learner_id) FILTER (total_points IS NOT NULL AND score_rank <= 10)
        AS top_ten_learners,
    avg(total_points) AS mean_total_points
FROM schools LEFT JOIN ({star.SCORES_V1}) USING (learner_id)
GROUP BY institution_name
"""

EXPERT_RATINGS = f"""
SELECT cohort_id, question, answer, count(*) AS responses,
    count(*) / sum(count(*)) OVER (PARTITION BY cohort_id, question) AS response_share
FROM (
    SELECT coalesce({sql.FOLDER_COHORT}, 'Unknown') AS cohort_id,
        unnest(['rating', 'rating2']) AS question,
        unnest([{normalize_text("rating")}, {normalize_text("rating2")}]) AS answer
    FROM (SELECT DISTINCT * EXCLUDE (ingestion_time) FROM {HISTORY["feedback"]})
    WHERE feedback_type = 'expert')
WHERE answer <> ''
GROUP BY cohort_id, question, answer
"""

SENTIMENT_TREND = f"""
SELECT *, lag(net_sentiment) OVER (PARTITION BY field_id, feedback_type ORDER BY cohort_id)
    AS previous_net_sentiment
FROM (
    SELECT cohort_id, field_id, feedback_type, count(*) AS responses,
        count(*) FILTER (sentiment_label = 'Positive') AS positive,
        count(*) FILTER (sentiment_label = 'Neutral') AS neutral,
        count(*) FILTER (sentiment_label = 'Negative') AS negative,
        (positive - negative) / nullif(count(sentiment_label), 0) AS net_sentiment
    FROM ({star.FACT_FEEDBACK})
    WHERE cohort_id IS NOT NULL
    GROUP BY cohort_id, field_id, feedback_type)
"""

DASH_ADMIN = f"""
SELECT learner_id, first_seen_date, latest_cohort_id, coalesce(enrolled, 0) AS enrollments,
    best_total_points, best_rank, coalesce(minutes, 0)::BIGINT AS learning_minutes,
    email_canonical, full_name_raw
FROM ({star.DIM_LEARNER})
LEFT JOIN (SELECT learner_id, count(*) AS enrolled
    FROM ({star.BRIDGE_LEARNER_FIELD}) GROUP BY ALL) USING (learner_id)
LEFT JOIN (SELECT learner_id, max(total_points) AS best_total_points, min(score_rank) AS best_rank
    FROM ({star.SCORES_V1}) WHERE total_points IS NOT NULL GROUP BY ALL) USING (learner_id)
LEFT JOIN (SELECT learner_id, sum(total_learning_minutes) AS minutes
    FROM ({star.FACT_ENGAGEMENT}) GROUP BY ALL) USING (learner_id)
LEFT JOIN secure_id_map USING (learner_id)
"""

DASH_MARKETING = f"""
WITH months AS (
    SELECT account_id, channel, date_trunc('month', metric_date)::DATE AS month_start,
        {total(f"CASE WHEN {IS_REACH_METRIC} THEN metric_value END")} AS reach,
        {sql.expand_template(total("CASE WHEN metric = '@' THEN metric_value END") + " AS @",
            ("clicks", "reactions", "new_followers"))}
    FROM {LATEST_METRICS} GROUP BY ALL)
SELECT this.*, (this.clicks + this.reactions) / nullif(this.reach, 0) AS engagement_rate,
    sum(this.new_followers) OVER (
        PARTITION BY this.account_id, this.channel ORDER BY this.month_start)::BIGINT
        AS followers_to_date,
    this.reach / nullif(earlier.reach, 0) - 1 AS reach_growth
FROM months AS this LEFT JOIN months AS earlier
    ON earlier.account_id = this.account_id AND earlier.channel = this.channel
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
"""

DASH_BOARD = f"""
WITH cohorts AS (
    SELECT cohort_name AS cohort_id, count(DISTINCT learner_id) AS learners,
        count(DISTINCT learner_id) FILTER (cohort_name = first_cohort) AS new_learners,
        count(DISTINCT {filled("highschool_name")}) AS institutions
    FROM (SELECT *, min(cohort_name) OVER (PARTITION BY learner_id) AS first_cohort
        FROM registrations WHERE cohort_name <> 'Unknown')
    GROUP BY cohort_name)
SELECT cohorts.*, learners / lag(learners) OVER (ORDER BY cohort_id) - 1 AS learner_growth,
    mean_total_points, positive_share
FROM cohorts
LEFT JOIN (SELECT cohort_id, avg(total_points) AS mean_total_points
    FROM ({star.SCORES_V1}) GROUP BY ALL) USING (cohort_id)
LEFT JOIN (
    SELECT cohort_id, count(*) FILTER (sentiment_label = 'Positive')
        / nullif(count(sentiment_label), 0) AS positive_share
    FROM ({star.FACT_FEEDBACK}) GROUP BY ALL) USING (cohort_id)
"""

DASH_PUBLIC = f"""
SELECT cohort_id, program, nationality AS citizenship, count(*) AS learners,
    CASE WHEN count(gpa) >= 5 THEN avg(gpa) END AS mean_gpa
FROM (
    SELECT cohort_name AS cohort_id, replace(program_selection, '_', ' ') AS program,
        coalesce(lower({filled("citizenship")}), 'not given') AS nationality, learner_id,
        max(gpa_4_scale) FILTER (gpa_4_scale BETWEEN 0 AND 4) AS gpa
    FROM registrations WHERE cohort_name <> 'Unknown' GROUP BY ALL)
GROUP BY cohort_id, program, nationality
HAVING count(*) >= 5
"""

_NEW_METRICS = f"""
    SELECT account_id, 'YouTube' AS channel, report_date AS metric_date, content AS item, 'views' AS metric,
        views AS metric_value
    FROM ({marketing_sql.YOUTUBE_TOP_CONTENT}) WHERE report_kind = 'standard'
    UNION ALL SELECT account_id, 'Web', report_date, country, 'requests', requests
    FROM ({marketing_sql.WEB_TRAFFIC})
    UNION ALL SELECT account_id, 'LinkedIn', metric_date, NULL,
        if(metric = 'total_followers', 'new_followers', replace(metric, '_total', '')),
        TRY_CAST(trunc(metric_value) AS BIGINT)
    FROM ({marketing_sql.LINKEDIN_DAILY})
    WHERE metric IN ('impressions_total', 'clicks_total', 'reactions_total', 'total_followers')"""

_CHANNEL_FILES = r"""
    SELECT source_file FROM bronze_files
    WHERE regexp_full_match(source_file, '(youtube|linkedin|analytics)/\d{1,18}/\d{4}-\d\d-\d\d/[^/]*')
        AND TRY_CAST(split_part(source_file, '/', 3) AS DATE) IS NOT NULL"""

_NEW_ROWS = {
    **{
        table: f"SELECT * EXCLUDE (row_idx), {sql.RUN_TIME} AS ingestion_time FROM ({query})"
        for table, query in ingestion_sql.NEW_SILVER_ROWS.items()
    },
    "marketing_metrics": f"SELECT *, {sql.RUN_TIME} AS ingestion_time FROM ({_NEW_METRICS})",
    "run_log": f"SELECT source_file FROM ({ingestion_sql.LOG_FILE_RUNS}) UNION {_CHANNEL_FILES}",
}

_CONTROL_TOTAL_VIEWS = (
    ("dim_learner", star.DIM_LEARNER, "registration_count"),
    ("scores_v1", star.SCORES_V1, "total_points"),
    ("engagement_v1", star.ENGAGEMENT_V1, "engagement_score"),
    ("dash_admin", DASH_ADMIN, "learning_minutes"),
    ("dash_board", DASH_BOARD, "positive_share"),
    ("dash_public", DASH_PUBLIC, "learners"),
    ("expert_ratings", EXPERT_RATINGS, "responses"),
    ("load_health", audit_sql.LOAD_HEALTH, "files"),
    ("dash_marketing", DASH_MARKETING, "clicks"),
    ("marketing_reach", marketing_sql.MARKETING_REACH, "reach"),
    ("marketing_dims", marketing_sql.MARKETING_DIMS, "member_id"),
    ("web_traffic", marketing_sql.WEB_TRAFFIC, "requests"),
)
_CONTROL_TOTALS_SQL = sql.union(
    f"""SELECT '{view}' AS view_name, count(*) AS row_count,
        coalesce(sum({column}), 0)::DOUBLE AS control_total FROM ({query})"""
    for view, query, column in _CONTROL_TOTAL_VIEWS
)

# Shadow each table with a CTE of its post-load rows so the view queries can be reused unchanged.
EXPORTS_TO_DASHBOARDS = f"""
WITH bronze_files AS (FROM bronze_files WHERE {sql.PENDING}),
secure_id_map AS ({ingestion_sql.UPSERT_IDENTITY_MAP}),
{", ".join(f"{table} AS (FROM {table} UNION ALL BY NAME ({query}))" for table, query in _NEW_ROWS.items())}
FROM ({_CONTROL_TOTALS_SQL})
"""
