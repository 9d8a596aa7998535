"""DuckDB reference queries for the parts of ``queries`` expressible in SQL. Tests compare their results."""

from __future__ import annotations

import string

from rollbook.llm.words import WORD_PATTERN

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM products QUALIFY rank <= 20
"""

# The columns of quality_verdicts up to and including the minimal policy's result (base_failed).
QUALITY_MEASUREMENTS = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')
        ) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

# The columns of archived_pages that do not depend on the record layout.
ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT * EXCLUDE refers_to, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""
