-- uses: typed_lines
SELECT file_id, line_no, reason, line FROM typed_lines WHERE reason IS NOT NULL
