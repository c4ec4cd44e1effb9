-- uses: usable_polls
SELECT site_id, term_id, crn, sec, poll_id, polled_at, max_enrollment, current_enrollment,
    open_seats
FROM usable_polls
QUALIFY place = count(*) OVER (PARTITION BY site_id, term_id, crn, sec)
