"""DuckDB reference SQL for the corpus queries that involve no model or randomness."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(n_words)) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', {", ".join(f"lead(word, {offset}) OVER along" for offset in range(5))}) shingle
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
holders AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM holders one JOIN holders other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON reached = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) LEFT JOIN sizes USING (doc_id)
"""

# Each retained range runs from the end of one duplicate window to the start of the next, or to the end of the text.
REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(range(n_bytes - 99)) AS start,
           unnest([bytes[i + 1 : i + 100] FOR i IN range(n_bytes - 99)]) AS content
    FROM texts
),
stops AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
    UNION ALL
    SELECT doc_id, n_bytes FROM texts
),
stretches AS (
    SELECT doc_id, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS resumes, start AS stop
    FROM stops QUALIFY stop > coalesce(resumes, -1)
)
SELECT doc_id, n_bytes, (n_bytes - sum(stop - coalesce(resumes, 0)))::BIGINT AS n_removed,
       count(*) FILTER (stop < n_bytes) AS n_spans,
       sha256(unhex(string_agg(hex(bytes[coalesce(resumes, 0) + 1 : stop]), '' ORDER BY stop))) AS kept_sha256
FROM texts JOIN stretches USING (doc_id)
GROUP BY doc_id, n_bytes
"""
