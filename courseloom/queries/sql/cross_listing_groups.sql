-- uses: clean_records
WITH RECURSIVE held AS (
    SELECT DISTINCT site_id, term_id, building, room, instructor, day, start_time, end_time,
        [subject, number] AS code
    FROM clean_records, unnest(regexp_extract_all(days, '[MTWRFSU]')) AS letters(day)
    WHERE subject IS NOT NULL AND number IS NOT NULL AND '00:00:00' < start_time
        AND start_time < end_time
), links AS (
    SELECT DISTINCT site_id, a.code, b.code AS other
    FROM held a JOIN held b
        USING (site_id, term_id, building, room, instructor, day, start_time, end_time)
    WHERE a.code != b.code
), connected AS (
    FROM links
    UNION
    SELECT site_id, c.code, l.other FROM connected c JOIN links l USING (site_id)
    WHERE c.other = l.code
)
SELECT site_id, code[1] AS subject, code[2] AS number,
    min(other)[1] AS group_subject, min(other)[2] AS group_number, count(*) AS group_size
FROM connected
GROUP BY ALL
