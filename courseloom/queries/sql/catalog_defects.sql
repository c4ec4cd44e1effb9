-- uses: section_rows
WITH s AS (SELECT *, crn IS NOT NULL AND sec IS NOT NULL AS registered FROM section_rows)
SELECT site_id, term_id, subject, number, title, crn, sec, max_enrollment, current_enrollment,
    defect, n_rows
FROM (
    SELECT *, 'omitted' AS defect FROM s WHERE NOT linked
    UNION ALL
    SELECT *, 'no_meetings' FROM s WHERE NOT registered
    UNION ALL
    SELECT *, 'split' FROM s WHERE registered
    QUALIFY count(*) OVER (PARTITION BY course_id, crn, sec) > 1
    UNION ALL
    SELECT *, 'shared_crn' FROM s WHERE registered
    QUALIFY count(DISTINCT course_id) OVER (PARTITION BY site_id, term_id, crn, sec) > 1
)
