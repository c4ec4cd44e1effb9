-- uses: typed_lines
SELECT *, lag(file_id) OVER in_time AS previous_file_id, lead(file_id) OVER in_time AS next_file_id
FROM csv_downloads
WHERE http_status = 200
    AND file_id IN (SELECT file_id FROM typed_lines GROUP BY file_id HAVING count(reason) = 0)
WINDOW in_time AS (PARTITION BY site_id, url ORDER BY fetched_at, file_id)
