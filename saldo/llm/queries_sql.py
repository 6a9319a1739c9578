"""The corpus queries that SQL can state, for DuckDB, by the plainest method and not by theirs."""

import string

_LOWER = f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_STRIPPED = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

DEDUPLICATED_LINES = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, {_LOWER.format(_STRIPPED)} AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
), repeated AS (
    SELECT key, max(doc_id) AS keeper
    FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS.format(_LOWER.format("text"))} AS words FROM documents
), sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    )) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reachable JOIN links ON src = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY 1) USING (doc_id)
"""

URL_VERDICTS = f"""
WITH parsed AS (
    SELECT page_id,
        {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(site, prefix, verdict, own) AS (
    VALUES ('org', '/', 'allow', true), ('example.org', '/es/', 'block', true),
        ('example.org', '/en/1', 'block', true), ('com', '/fr/', 'allow', true),
        ('com', '/de/', 'block', true), ('ads.*', '/', 'block', false)
    UNION ALL
    SELECT '*', unnest(['/login/', '/wp-admin/', '/cart/', '/checkout/', '/search/', '/*/tag/']),
        'block', false
)
SELECT page_id, host, path, if(own, site || prefix, NULL) AS rule,
    coalesce(verdict, 'allow') AS verdict, if(NOT own, site || prefix, NULL) AS general_rule
FROM parsed LEFT JOIN rules
    ON '.' || host LIKE '%.' || replace(site, '*', '%')
    AND path LIKE replace(prefix, '*', '%') || '%'
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY own DESC, length(site || prefix) DESC, site || prefix DESC
) = 1
"""

DEDUPLICATED_PASSAGES = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS.format("text")} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS span
    FROM worded
), compared AS (
    SELECT *, span IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY span) AS repeats
    FROM placed
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM compared
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
