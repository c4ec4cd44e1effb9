SELECT kind, site_id, url,
    first(id ORDER BY fetched_at DESC, id DESC) FILTER (http_status = 200) AS capture_id,
    max(fetched_at) FILTER (http_status = 200) AS fetched_at,
    count(*) AS attempts,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures
FROM (
    SELECT 'page' AS kind, page_id AS id, site_id, url, fetched_at, http_status FROM page_captures
    UNION ALL
    SELECT 'csv', file_id, site_id, url, fetched_at, http_status FROM csv_downloads
)
GROUP BY ALL
