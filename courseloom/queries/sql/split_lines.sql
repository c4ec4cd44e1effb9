-- Every line with its values and its file's header names.
-- uses: repair_csv_quotes
WITH cut AS (
    SELECT file_id, line_no, line,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        NOT regexp_full_match(repaired || ',', '(("[^"]*"[^,]*|[^",][^,]*|),)*') AS unclosed,
        [nullif(if(regexp_full_match(f, '"[^"]*"'), f[2:-2], f), '')
            FOR f IN regexp_extract_all(repaired || ',', '("[^"]*"[^,]*|[^",][^,]*|),', 1)] AS cells
    FROM csv_lines JOIN repair_csv_quotes USING (file_id, line_no)
)
SELECT l.*, if(h.unclosed, [], [lower(trim(coalesce(n, ''), ' ')) FOR n IN h.cells]) AS names
FROM cut l JOIN cut h ON h.file_id = l.file_id AND h.is_header
