SELECT file_id, line_no,
    regexp_replace(line, '([^,])"([^,])', '\1\2', 'g') AS repaired,
    (length(line) - length(repaired))::INT AS removed
FROM csv_lines
