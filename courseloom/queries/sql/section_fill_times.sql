-- uses: usable_polls
SELECT site_id, term_id, crn, sec, count(*) AS n_polls, max(current_enrollment) AS peak_students,
    min(polled_at) FILTER (is_full) AS first_full_at,
    coalesce(sum(epoch_us(next_at) - epoch_us(polled_at)) FILTER (is_full), 0)
        / 3600000000 AS hours_full
FROM (
    SELECT *, lead(polled_at)
        OVER (PARTITION BY site_id, term_id, crn, sec ORDER BY place) AS next_at
    FROM usable_polls
)
GROUP BY ALL
