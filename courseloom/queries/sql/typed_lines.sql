-- Headers and record lines as enrollment columns, with the reason why a line is unloadable.
-- uses: split_lines, required_names
SELECT file_id, line_no, line, is_header,
    CASE
        WHEN is_header THEN if(list_has_all(names, required), NULL, 'bad_header')
        WHEN unclosed THEN 'unclosed_quote'
        WHEN len(cells) != len(names) THEN 'field_count'
        WHEN len([n FOR n IN [v[4], v[6], v[7]] IF n IS NOT NULL
            AND NOT (regexp_full_match(n, ' *[+-]?[0-9]+ *')
                AND try_cast(n AS BIGINT) IS NOT NULL)]) > 0
            THEN 'bad_integer'
    END AS reason,
    v[1] AS subject, v[2] AS number, v[3] AS title, try_cast(v[4] AS BIGINT) AS crn, v[5] AS sec,
    try_cast(v[6] AS BIGINT) AS max_enrollment, try_cast(v[7] AS BIGINT) AS current_enrollment,
    v[8] AS building, v[9] AS room, v[10] AS instructor, v[11] AS start_time, v[12] AS end_time,
    v[13] AS days
FROM (
    SELECT *, [cells[list_position(names, n)] FOR n IN required] AS v
    FROM split_lines, required_names
)
WHERE is_header OR line != '' AND list_has_all(names, required)
