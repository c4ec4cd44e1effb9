-- uses: meetings
WITH placed AS (
    FROM meetings WHERE building IS NOT NULL AND room IS NOT NULL
), moments AS (
    SELECT *, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM placed
), pieces AS (
    SELECT *, sum(step) OVER in_order > 0 AS busy, lead(moment) OVER in_order AS next_moment
    FROM moments
    WINDOW in_order AS (PARTITION BY site_id, term_id, building, room, day ORDER BY moment)
)
SELECT site_id, term_id, building, room, count(DISTINCT (crn, sec)) AS n_sections,
    (sum(next_moment - moment) FILTER (busy))::BIGINT AS busy_seconds,
    coalesce(sum(greatest(least(next_moment, 64800) - greatest(moment, 28800), 0))
        FILTER (busy AND day NOT IN ('S', 'U')), 0) / 180000 AS daytime_share
FROM pieces
GROUP BY ALL
