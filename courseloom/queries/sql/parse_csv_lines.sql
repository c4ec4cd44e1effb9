-- uses: split_lines
SELECT file_id, line_no,
    if(corrupt, NULL,
        [{'name': names[i], 'value': cells[i]} FOR i IN generate_series(1, len(names))]) AS fields,
    corrupt
FROM (SELECT *, unclosed OR len(cells) != len(names) AS corrupt FROM split_lines)
WHERE NOT is_header AND line != ''
