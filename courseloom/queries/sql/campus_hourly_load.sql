-- uses: meetings
SELECT site_id, term_id, day, hour::INT AS hour, count(*) AS n_sections,
    sum(size)::BIGINT AS students,
    sum(size) = max(sum(size)) OVER (PARTITION BY site_id, term_id) AS is_peak
FROM (
    SELECT DISTINCT site_id, term_id, crn, sec, day, hour
    FROM meetings JOIN range(24) AS clock(hour) ON starts < (hour + 1) * 3600 AND ends > hour * 3600
)
JOIN (
    SELECT site_id, term_id, crn, sec, coalesce(max(current_enrollment), 0) AS size
    FROM enrollment GROUP BY ALL
) USING (site_id, term_id, crn, sec)
GROUP BY site_id, term_id, day, hour
