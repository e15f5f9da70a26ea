"""DuckDB SQL reference queries for some of the jobs, run against views named after the input tables."""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), places AS (
    SELECT page_id, CASE WHEN contains(url, '://')
        THEN split_part(split_part(substr(url, instr(url, '://') + 3), '?', 1), '#', 1) ELSE '' END AS place
    FROM pages
), located AS (
    SELECT page_id, substr(place, length(split_part(place, '/', 1)) + 1) AS path,
        translate(split_part(place, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM places
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

EXACT_DUPLICATE_GROUPS = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""

# Texts are represented as lists of bytes, each encoded as two hexadecimal digits.
TEXTS_WITHOUT_REPEATED_WINDOWS = """
WITH spelled AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
), places AS (
    SELECT doc_id, unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM spelled
), windows AS (
    SELECT *, string_agg(byte, '') OVER ahead AS content FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, byte, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (along ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS continues
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
