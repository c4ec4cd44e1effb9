-- The catalog's sections, with their ids and the number of their records.
SELECT *,
    md5('section|' || course_key || '|' || own_key)::UUID::VARCHAR AS section_id,
    md5('course|' || course_key)::UUID::VARCHAR AS course_id,
    subject IS NOT NULL AND number IS NOT NULL AND title IS NOT NULL AS linked
FROM (
    SELECT site_id, term_id, subject, number, title, crn, sec, max_enrollment, current_enrollment,
        array_to_string([coalesce(length(v) || ':' || v, '~')
            FOR v IN [site_id::VARCHAR, term_id, subject, number, title]], '|') AS course_key,
        array_to_string([coalesce(length(v) || ':' || v, '~')
            FOR v IN [crn::VARCHAR, sec, max_enrollment::VARCHAR, current_enrollment::VARCHAR]],
            '|') AS own_key,
        count(*) AS n_rows
    FROM enrollment
    GROUP BY ALL
)
