-- uses: section_rows
SELECT site_id, term_id, section_id, subject, number, title, crn, sec, max_enrollment,
    current_enrollment
FROM section_rows
