-- Each course's sections once per description row. A course with a null key has one placeholder.
-- uses: distinct_courses, nest_section_days
WITH described AS (
    SELECT distinct_courses.*, coalesce(description, '') AS description
    FROM distinct_courses LEFT JOIN course_desc USING (site_id, term_id, subject, number)
)
SELECT *
FROM (
    SELECT * FROM described WHERE title IS NOT NULL
    UNION ALL
    SELECT DISTINCT * FROM described WHERE title IS NULL
)
LEFT JOIN nest_section_days USING (site_id, term_id, subject, number, title)
