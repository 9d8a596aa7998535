"""The results of ``rollbook.plans.matching`` in DuckDB SQL, by comparing all pairs."""

from __future__ import annotations

from rollbook.plans.common_sql import SCORE_ROWS, filled, normalize_text

RESOLVE_LEARNERS = f"""
WITH typed AS (
    SELECT learner_identifier, {normalize_text("learner_identifier")} AS folded, count(*) AS occurrences
    FROM (SELECT learner_identifier FROM scores_raw
        UNION ALL SELECT learner_identifier FROM ka_activity
        UNION ALL SELECT learner_identifier FROM feedback)
    WHERE learner_identifier IS NOT NULL
    GROUP BY ALL),
by_email AS (
    SELECT {normalize_text("email_canonical")} AS folded, count(*) AS emails, min(learner_id) AS email_owner
    FROM secure_id_map GROUP BY ALL),
by_name AS (
    SELECT {normalize_text("full_name_raw")} AS folded, count(*) AS namesakes, min(learner_id) AS name_owner
    FROM secure_id_map GROUP BY ALL),
matched AS (
    SELECT *, CASE
        WHEN folded IN ('', 'anonymous') THEN 'anonymous'
        WHEN emails = 1 THEN 'email'
        WHEN emails > 1 OR namesakes > 1 THEN 'ambiguous'
        WHEN namesakes = 1 THEN 'name'
        ELSE 'none' END AS match_type
    FROM typed LEFT JOIN by_email USING (folded) LEFT JOIN by_name USING (folded))
SELECT learner_identifier,
    CASE match_type WHEN 'email' THEN email_owner WHEN 'name' THEN name_owner END AS learner_id,
    match_type, occurrences
FROM matched
"""


def _within_one_edit(a: str, b: str) -> str:
    """Build a character-based predicate for edit distance <= 1, since DuckDB's built-in counts bytes."""
    max_length = f"greatest(length({a}), length({b}))"
    return f"""CASE WHEN abs(length({a}) - length({b})) <= 1
        AND (left({a}, {max_length} // 2 - 1) = left({b}, {max_length} // 2 - 1)
            OR right({a}, {max_length} // 2) = right({b}, {max_length} // 2))
        THEN list_bool_or(list_transform(range({max_length}), lambda kept:
            left({a}, kept) = left({b}, kept)
            AND right({a}, {max_length} - kept - 1) = right({b}, {max_length} - kept - 1))) END"""


FUZZY_MATCH_LEARNERS = f"""
WITH known AS (
    SELECT learner_id, {normalize_text("email_canonical")} AS email, {normalize_text("full_name_raw")} AS full_name
    FROM secure_id_map),
typed AS (
    SELECT {normalize_text("learner_identifier")} AS typed_name FROM scores_raw
    UNION SELECT {normalize_text("learner_identifier")} FROM ka_activity
    EXCEPT SELECT email FROM known
    EXCEPT SELECT full_name FROM known)
SELECT typed_name, learner_id, count(*) OVER (PARTITION BY typed_name) AS candidates
FROM typed JOIN known ON {_within_one_edit("typed_name", "full_name")}
WHERE typed_name NOT IN ('', 'anonymous') AND NOT contains(typed_name, '@') AND full_name <> ''
"""

LINK_LEARNER_ALIASES = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT CASE WHEN contains(email, '@') THEN 'email:' || {normalize_text("email")} END AS address,
        'user:' || lower({filled("user_name")}) AS login
    FROM {SCORE_ROWS}),
links AS (
    SELECT * FROM seen WHERE address IS NOT NULL AND login IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY login) <= 5),
steps AS (SELECT address AS here, login AS there FROM links UNION SELECT login, address FROM links),
aliases AS (SELECT address AS alias FROM seen UNION SELECT login FROM seen),
reached(alias, other) AS (
    SELECT alias, alias FROM aliases WHERE alias IS NOT NULL
    UNION SELECT alias, there FROM reached JOIN steps ON other = here)
SELECT alias, min(other) AS group_alias, count(DISTINCT other) AS group_size,
    min(learner_id) AS learner_id
FROM reached LEFT JOIN secure_id_map ON other = 'email:' || email_canonical
GROUP BY alias
"""

CLUSTER_INSTITUTIONS = rf"""
WITH RECURSIVE schools AS (
    SELECT name, count(*) AS uses, regexp_replace(lower(name), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS plain
    FROM (SELECT {filled("highschool_name")} AS name FROM registrations)
    WHERE name IS NOT NULL GROUP BY name),
steps AS MATERIALIZED (
    SELECT a.name AS here, b.name AS there
    FROM schools AS a JOIN schools AS b ON {_within_one_edit("a.plain", "b.plain")}
    WHERE a.plain <> '' AND b.plain <> ''),
reached(origin, origin_uses, name) AS (
    SELECT name, uses, name FROM schools
    UNION SELECT origin, origin_uses, there FROM reached JOIN steps ON name = here)
SELECT origin AS institution_name, first(name ORDER BY uses DESC, name) AS canonical_name,
    count(*) AS spellings, origin_uses AS registration_rows
FROM reached JOIN schools USING (name)
GROUP BY origin, origin_uses
"""
