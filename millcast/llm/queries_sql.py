"""Naive DuckDB reference implementations of the ``queries`` expressible in SQL, used to cross-check their results."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
),
links AS (
    SELECT a, b FROM pairs JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * shared >= 75 * (p.n + q.n - shared)
),
reach (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW copies AS (PARTITION BY normalized)
"""

WORDS_LEFT_AFTER_REPEATS = f"""
WITH words AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 11)) AS start,
           unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS content
    FROM words
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place, true AS goes
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
),
placed AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM words)
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

ARCHIVED_PAYLOADS = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM (
    SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
