SELECT site_id, term_id, subject, number,
    count(DISTINCT title) AS n_titles, count(description) AS n_descriptions,
    count(DISTINCT description) AS n_texts,
    CASE
        WHEN count(*) = n_descriptions THEN 'unscheduled'
        WHEN n_descriptions = 0 THEN 'missing'
        WHEN n_texts > 1 THEN 'conflicting'
        WHEN n_descriptions > 1 THEN 'repeated'
        WHEN max(description) = '' THEN 'blank'
        ELSE 'ok'
    END AS status
FROM (FROM enrollment UNION ALL BY NAME FROM course_desc)
WHERE subject != '' AND number != ''
GROUP BY site_id, term_id, subject, number
