-- uses: typed_lines
SELECT * EXCLUDE (line, is_header, reason) FROM typed_lines WHERE NOT is_header AND reason IS NULL
