-- uses: section_rows
SELECT DISTINCT site_id, term_id, course_id, subject, number, title FROM section_rows
