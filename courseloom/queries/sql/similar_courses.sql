WITH texts AS (
    SELECT site_id, subject, number, first(description ORDER BY term_id DESC, description) AS text
    FROM course_desc WHERE subject != '' AND number != '' AND description != '' GROUP BY ALL
), words AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, subject, number) AS size
    FROM (
        SELECT DISTINCT site_id, subject, number,
            lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word
        FROM texts
    )
)
SELECT site_id, a.subject AS subject_a, a.number AS number_a, b.subject AS subject_b,
    b.number AS number_b,
    count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM words a JOIN words b USING (site_id, word)
WHERE (a.subject, a.number) < (b.subject, b.number)
GROUP BY ALL
HAVING similarity >= 0.6
