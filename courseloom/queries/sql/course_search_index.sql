WITH texts AS (
    SELECT site_id, term_id, subject, number, title AS text, true AS is_title
    FROM enrollment WHERE subject IS NOT NULL AND number IS NOT NULL
    UNION
    SELECT *, false FROM course_desc SEMI JOIN enrollment USING (site_id, term_id, subject, number)
), postings AS (
    SELECT site_id, term_id, lower(token) AS word, subject, number, bool_or(is_title) AS in_title
    FROM (SELECT *, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS token FROM texts)
    GROUP BY ALL
)
SELECT site_id, term_id, word,
    list(struct_pack(subject, number) ORDER BY subject, number) AS courses,
    count(*) AS n_courses, count(*) FILTER (in_title) AS n_in_title
FROM postings
GROUP BY ALL
