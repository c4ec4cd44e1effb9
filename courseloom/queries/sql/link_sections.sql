-- uses: distinct_sections, distinct_courses
SELECT site_id, term_id, section_id, course_id, subject, number, title, crn, sec,
    max_enrollment, current_enrollment, course_id IS NOT NULL AS linked
FROM distinct_sections
LEFT JOIN distinct_courses USING (site_id, term_id, subject, number, title)
