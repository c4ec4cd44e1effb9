-- uses: stream_latest_seats
SELECT site_id, term_id, crn, sec,
    coalesce(p.max_enrollment, seats) AS max_enrollment,
    coalesce(p.current_enrollment, students) AS current_enrollment,
    polled_at,
    CASE
        WHEN s.site_id IS NULL THEN 'inserted'
        WHEN polled_at IS NULL THEN 'unchanged'
        WHEN p.max_enrollment = seats AND p.current_enrollment = students THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM (
    SELECT site_id, term_id, crn, sec, max(max_enrollment) AS seats,
        max(current_enrollment) AS students
    FROM enrollment WHERE crn IS NOT NULL AND sec IS NOT NULL GROUP BY ALL
) s
FULL JOIN stream_latest_seats p USING (site_id, term_id, crn, sec)
