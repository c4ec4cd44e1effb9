WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
        OVER (PARTITION BY site_id ORDER BY fetched_at) AS pause
    FROM page_captures
), runs AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
        OVER (PARTITION BY site_id ORDER BY fetched_at) AS run
    FROM paused
)
SELECT site_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (http_status = 200 AND (html IS NULL OR html = '')) AS empty_pages
FROM runs
GROUP BY site_id, run
