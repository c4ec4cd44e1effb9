-- A free stretch starts at 08:00 or at a meeting's end, unless a meeting covers that moment.
-- uses: meetings
WITH placed AS (
    FROM meetings WHERE building IS NOT NULL AND room IS NOT NULL
), openings AS (
    SELECT site_id, term_id, building, room, unnest(['M', 'T', 'W', 'R', 'F']) AS day,
        28800 AS since FROM placed
    UNION
    SELECT site_id, term_id, building, room, day, ends FROM placed
    WHERE ends > 28800 AND day NOT IN ('S', 'U')
), stretches AS (
    SELECT site_id, term_id, building, room, day, since,
        least(min(starts) FILTER (ends > since), 64800) AS until
    FROM openings LEFT JOIN placed USING (site_id, term_id, building, room, day)
    GROUP BY ALL
)
SELECT site_id, term_id, building, room, day,
    (TIME '00:00' + to_seconds(since))::VARCHAR AS free_from,
    (TIME '00:00' + to_seconds(until))::VARCHAR AS free_until,
    until - since AS free_seconds
FROM stretches
WHERE until - since >= 3000
