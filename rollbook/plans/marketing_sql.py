"""The results of ``rollbook.plans.marketing`` in DuckDB SQL."""

from __future__ import annotations

from rollbook.plans import common_sql as sql
from rollbook.plans.common_sql import (
    ROWS,
    cell_by_header_ignore_case,
    count,
    filled,
    normalize_text,
    has,
    parse_number,
    total,
)

IS_REACH_METRIC = """(channel = 'YouTube' AND metric = 'views' OR channel = 'LinkedIn'
    AND metric = 'impressions' OR channel = 'Web' AND metric = 'requests')"""

LATEST_METRICS = """(
    SELECT * FROM marketing_metrics WHERE metric_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, channel, metric_date, item, metric
        ORDER BY ingestion_time DESC, metric_value DESC NULLS LAST) = 1)"""

_LATEST_CELL_FIRST = (
    "report_date DESC, arrived_at DESC, source_file DESC, row_idx DESC, place"
)


def _reports(folder: str, condition: str) -> str:
    return rf"""(
    SELECT source_file, TRY_CAST(split_part(source_file, '/', 2) AS BIGINT) AS account_id,
        TRY_CAST(split_part(source_file, '/', 3) AS DATE) AS report_date, arrived_at AS arrival
    FROM {sql.FILES}
    WHERE regexp_full_match(source_file, '{folder}/\d{{1,18}}/\d{{4}}-\d\d-\d\d/[^/]*')
        AND report_date IS NOT NULL AND ({condition}))"""


def _select_latest_reports(
    folder: str, condition: str, kind_expr: str = "'standard'"
) -> str:
    return f"""(
    SELECT *, {kind_expr} AS report_kind FROM {_reports(folder, condition)}
    QUALIFY row_number() OVER (PARTITION BY account_id, report_date, report_kind
        ORDER BY arrival DESC, source_file DESC) = 1)"""


def _last_value(metric: str) -> str:
    return f"""last({cell_by_header_ignore_case("value")} ORDER BY row_idx)
        FILTER ({normalize_text(cell_by_header_ignore_case("metric"))} = '{metric}')"""


YOUTUBE_SUMMARY = f"""
SELECT account_id, report_date, {count("viewed")} AS total_views,
    {parse_number("watched")} AS watch_time_hours, {count("subscribed")} AS subscribers, source_file
FROM (
    SELECT account_id, report_date, source_file, {_last_value("total views")} AS viewed,
        {_last_value("watch time (hours)")} AS watched, {_last_value("subscribers")} AS subscribed
    FROM {_select_latest_reports("youtube", has("metric", "value"))} LEFT JOIN {ROWS} USING (source_file)
    GROUP BY account_id, report_date, source_file)
"""

_CONTENT_KIND = f"""CASE WHEN contains({sql.FILE_NAME}, 'last 48 hours') THEN 'last_48_hours'
    ELSE 'standard' END"""

YOUTUBE_TOP_CONTENT = f"""
SELECT *, rank() OVER (PARTITION BY account_id, report_date, report_kind
    ORDER BY views DESC NULLS LAST) AS view_rank
FROM (
    SELECT account_id, report_date, report_kind, {filled(cell_by_header_ignore_case("content"))} AS content,
        sum({count(cell_by_header_ignore_case("views"))})::BIGINT AS views
    FROM {_select_latest_reports("youtube", has("content", "views"), _CONTENT_KIND)}
    JOIN {ROWS} USING (source_file)
    GROUP BY ALL)
WHERE content IS NOT NULL
"""

_IS_SEARCH = has("search term", "views")
_IS_DEVICE = has("platform & device", "views (%)")

YOUTUBE_BREAKDOWNS = rf"""
WITH written AS (
    SELECT source_file, row_idx, account_id, report_date,
        if({_IS_SEARCH}, 'search', 'device') AS breakdown,
        {filled(f"if({_IS_SEARCH}, {cell_by_header_ignore_case('search term')}, {cell_by_header_ignore_case('platform & device')})")}
            AS whole_label,
        regexp_replace({sql.strip(f"if({_IS_SEARCH}, {cell_by_header_ignore_case('views')}, {cell_by_header_ignore_case('views (%)')})")},
            '[, ]', '', 'g') AS figure
    FROM {_reports("youtube", f"{_IS_SEARCH} OR {_IS_DEVICE}")} JOIN {ROWS} USING (source_file)),
located AS (
    SELECT *, CASE WHEN breakdown = 'device'
        THEN nullif(strpos(reverse(whole_label), ' - '), 0) - 1 END AS tail
    FROM written)
SELECT source_file, row_idx, account_id, report_date, breakdown,
    {filled("coalesce(left(whole_label, -tail - 3), whole_label)")} AS label,
    {filled("right(whole_label, tail)")} AS device,
    CASE WHEN regexp_full_match(figure, '<?\d+|\d+\({sql.DECIMAL}%\)')
        THEN TRY_CAST(regexp_extract(figure, '\d+') AS BIGINT) END AS views,
    regexp_full_match(figure, '<\d+') IS TRUE AS is_upper_bound,
    TRY_CAST(regexp_extract(figure, '^\d+\(({sql.DECIMAL})%\)$', 1) AS DOUBLE) AS share_pct
FROM located
"""

LINKEDIN_DAILY = f"""
SELECT account_id, metric_date, metric, metric_value, source_file
FROM (
    SELECT *, {sql.parse_timestamp("day_text")}::DATE AS metric_date, {parse_number("cell")} AS metric_value,
        trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_') AS metric
    FROM (SELECT *, {sql.strip(cell_by_header_ignore_case("date"))} AS day_text
        FROM {_reports("linkedin", has("date"))} JOIN {sql.CELLS} USING (source_file)))
WHERE metric_date IS NOT NULL AND metric_value IS NOT NULL AND metric NOT IN ('', 'date')
QUALIFY row_number() OVER (
    PARTITION BY account_id, metric_date, metric ORDER BY {_LATEST_CELL_FIRST}) = 1
"""

COMPETITOR_METRICS = f"""
SELECT account_id, competitor_name, metric, metric_date,
    dense_rank() OVER (ORDER BY competitor_name) AS competitor_id, metric_value
FROM (
    SELECT *, {sql.parse_timestamp("name")}::DATE AS metric_date, {parse_number("cell")} AS metric_value,
        {normalize_text(cell_by_header_ignore_case("competitor"))} AS competitor_name, {normalize_text(cell_by_header_ignore_case("metric"))} AS metric
    FROM {_reports("linkedin", has("competitor", "metric"))} JOIN {sql.CELLS} USING (source_file))
WHERE metric_date IS NOT NULL AND metric_value IS NOT NULL AND competitor_name <> '' AND metric <> ''
QUALIFY row_number() OVER (
    PARTITION BY account_id, competitor_name, metric, metric_date ORDER BY {_LATEST_CELL_FIRST}) = 1
"""

WEB_TRAFFIC = f"""
SELECT *,
    requests / nullif(sum(requests) OVER (PARTITION BY account_id, report_date), 0) AS request_share,
    year(report_date) AS year, month(report_date) AS month, week(report_date) AS week
FROM (
    SELECT account_id, report_date, coalesce(lower({filled(cell_by_header_ignore_case("name"))}), 'unknown') AS country,
        sum({count(cell_by_header_ignore_case("requests"))})::BIGINT AS requests
    FROM {_select_latest_reports("analytics", has("name", "requests"))} JOIN {ROWS} USING (source_file)
    GROUP BY ALL)
WHERE requests IS NOT NULL
"""

MARKETING_DIMS = f"""
SELECT 'content' AS dimension,
    row_number() OVER (ORDER BY min(ingestion_time) >= {sql.FIRST_RUN}, member_name) AS member_id,
    member_name
FROM (SELECT {filled("item")} AS member_name, * FROM marketing_metrics WHERE channel = 'YouTube')
WHERE member_name IS NOT NULL
GROUP BY member_name
UNION ALL SELECT 'channel', unnest([1, 2, 3]), unnest(['YouTube', 'LinkedIn', 'Web'])
"""

MARKETING_REACH = sql.union(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', metric_date)::DATE AS period_start, channel,
        {total("metric_value")} AS reach, count(DISTINCT account_id) AS accounts
    FROM {LATEST_METRICS} WHERE {IS_REACH_METRIC} GROUP BY ALL"""
    for grain in ("day", "week")
)

MARKETING_CONVERSION = f"""
WITH days AS (SELECT * FROM ({MARKETING_REACH}) WHERE grain = 'day'),
cohorts AS (
    SELECT cohort_id, (cohort_id || '-01')::DATE AS start_date,
        unnest(['YouTube', 'LinkedIn', 'Web']) AS channel, count(DISTINCT learner_id) AS learners,
        count(DISTINCT learner_id) FILTER (where_heard_category = 'social_media')
            AS social_media_learners
    FROM (SELECT *, {sql.month("cohort_name")} AS cohort_id FROM registrations)
    WHERE cohort_id IS NOT NULL GROUP BY cohort_id)
SELECT cohort_id, cohorts.channel, {total("reach")} AS reach_before, learners, social_media_learners,
    1000 * learners / nullif(sum(reach), 0) AS learners_per_thousand
FROM cohorts LEFT JOIN days
    ON cohorts.channel = days.channel AND period_start BETWEEN start_date - 28 AND start_date - 1
GROUP BY cohort_id, cohorts.channel, learners, social_media_learners
"""

MARKETING_SPIKES = f"""
WITH days AS (SELECT * FROM ({MARKETING_REACH}) WHERE grain = 'day'),
started AS (SELECT learner_id, {sql.utc_date("start_time")} AS start_date FROM registrations),
spikes AS (
    SELECT today.channel, today.period_start AS spike_date, today.reach, avg(past.reach) AS baseline
    FROM days AS today JOIN days AS past ON past.channel = today.channel
        AND past.period_start BETWEEN today.period_start - 28 AND today.period_start - 1
    GROUP BY today.channel, today.period_start, today.reach
    HAVING count(*) >= 7 AND sum(past.reach) > 0 AND today.reach * count(*) > 2 * sum(past.reach))
SELECT *,
    (SELECT count(DISTINCT learner_id) FROM started
        WHERE start_date BETWEEN spike_date - 3 AND spike_date - 1) AS learners_before,
    (SELECT count(DISTINCT learner_id) FROM started
        WHERE start_date BETWEEN spike_date AND spike_date + 2) AS learners_after
FROM spikes
"""

EXPORTS_TO_REACH = f"""
WITH figures AS (
    SELECT account_id, 'YouTube' AS channel, report_date AS day, views AS reached
    FROM ({YOUTUBE_TOP_CONTENT}) WHERE report_kind = 'standard'
    UNION ALL SELECT account_id, 'LinkedIn', metric_date, TRY_CAST(trunc(metric_value) AS BIGINT)
    FROM ({LINKEDIN_DAILY}) WHERE metric = 'impressions_total'
    UNION ALL SELECT account_id, 'Web', report_date, requests FROM ({WEB_TRAFFIC}))
SELECT grain, date_trunc(grain, day)::DATE AS period_start, channel, {total("reached")} AS reach,
    count(DISTINCT account_id) AS accounts
FROM (SELECT *, unnest(['day', 'week']) AS grain FROM figures)
GROUP BY ALL
"""
