-- uses: split_lines, required_names
SELECT site_id, url, file_id,
    list_sort([n FOR n IN required IF n NOT IN present]) AS missing,
    list_sort(list_distinct([n FOR n IN present IF n NOT IN required])) AS extra,
    present != lag(present) OVER (PARTITION BY site_id, url ORDER BY fetched_at, file_id) AS changed
FROM (
    SELECT *, [n FOR n IN coalesce(names, []) IF n != ''] AS present
    FROM csv_downloads LEFT JOIN (FROM split_lines WHERE is_header) USING (file_id)
    WHERE http_status = 200
), required_names
