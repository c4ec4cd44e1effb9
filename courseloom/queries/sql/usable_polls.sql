SELECT *, max_enrollment > 0 AND current_enrollment >= max_enrollment AS is_full,
    greatest(max_enrollment - current_enrollment, 0) AS open_seats,
    row_number() OVER (PARTITION BY site_id, term_id, crn, sec ORDER BY polled_at, poll_id) AS place
FROM (SELECT DISTINCT * FROM seat_polls)
WHERE crn IS NOT NULL AND sec IS NOT NULL AND max_enrollment IS NOT NULL
    AND current_enrollment IS NOT NULL
