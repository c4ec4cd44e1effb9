WITH sentences AS (
    SELECT *, unnest(regexp_extract_all(description, '(?i)also offered as([^.]*)', 1)) AS sentence
    FROM course_desc WHERE subject != '' AND number != ''
), mentions AS (
    SELECT *, unnest(regexp_extract_all(sentence, '[A-Za-z0-9]+ [0-9][A-Za-z0-9]*')) AS code
    FROM sentences
), claims AS (
    SELECT DISTINCT site_id, term_id, subject, number,
        split_part(code, ' ', 1) AS other_subject, split_part(code, ' ', 2) AS other_number
    FROM mentions
    WHERE regexp_full_match(code, '[A-Z]{2,4} [0-9]{4}') AND code != subject || ' ' || number
)
SELECT c.*, CASE
    WHEN EXISTS (
        FROM claims b WHERE b.site_id = c.site_id AND b.term_id = c.term_id
            AND b.subject = c.other_subject AND b.number = c.other_number
            AND b.other_subject = c.subject AND b.other_number = c.number
    ) THEN 'mutual'
    WHEN EXISTS (
        FROM course_desc d WHERE d.site_id = c.site_id AND d.term_id = c.term_id
            AND d.subject = c.other_subject AND d.number = c.other_number
    ) THEN 'one_sided'
    ELSE 'unlisted' END AS status
FROM claims c
