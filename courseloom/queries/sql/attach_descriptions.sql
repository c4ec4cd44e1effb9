-- uses: distinct_courses
SELECT site_id, term_id, subject, number, title, coalesce(description, '') AS description
FROM distinct_courses LEFT JOIN course_desc USING (site_id, term_id, subject, number)
