"""Reference implementations of corpus queries in DuckDB SQL, for validation on small tables."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t-\r]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT ours.doc_id AS src, theirs.doc_id AS dst, count(*) AS n_shared
    FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT src, dst
    FROM shared JOIN sizes ours ON ours.doc_id = src JOIN sizes theirs ON theirs.doc_id = dst
    WHERE 100 * n_shared >= 75 * (ours.n_shingles + theirs.n_shingles - n_shared)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON other_id = src)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

DEDUPLICATED_LINES = r"""
WITH
split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place AS first_place, lead(place, 2) OVER in_text AS last_place,
        [line, lead(line) OVER in_text, lead(line, 2) OVER in_text] AS content
    FROM lines WHERE regexp_matches(line, '[^ \t-\r]')
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY last_place IS NOT NULL),
repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_place) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, last_place + 1)) AS place, true AS removed
    FROM repeats),
shortened AS (
    SELECT doc_id, count(removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY ALL)
SELECT doc_id, rest AS text, coalesce(n_removed, 0) AS n_removed_lines
FROM documents LEFT JOIN shortened USING (doc_id)
"""
