-- uses: accepted_downloads, bind_enrollment_columns
WITH blocks AS (
    SELECT *,
        unnest(regexp_extract_all(if(regexp_matches(days, '[^ ]'), days, 'X'), '[^ ]')) AS day,
        [if(regexp_full_match(t, ' *([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2} *'),
            try_cast(trim(t) AS TIME), TIME '00:00')
            FOR t IN [start_time, end_time]] AS times
    FROM bind_enrollment_columns
    WHERE crn IS NOT NULL AND sec IS NOT NULL
), sections AS (
    SELECT file_id AS capture, crn, sec, max(max_enrollment) AS seats,
        max(current_enrollment) AS students,
        list_sort(list(DISTINCT (day, building, room, instructor, times))) AS meetings
    FROM blocks GROUP BY ALL
), steps AS (
    SELECT site_id, url, file_id, previous_file_id FROM accepted_downloads
    WHERE previous_file_id IS NOT NULL
)
SELECT site_id, url, file_id, previous_file_id, crn, sec,
    CASE WHEN o.capture IS NULL THEN 'added' WHEN n.capture IS NULL THEN 'dropped'
        ELSE 'changed' END AS change,
    o.seats AS old_seats, n.seats AS new_seats, o.students AS old_students,
    n.students AS new_students,
    o.meetings != n.meetings AS meetings_changed
FROM (FROM steps JOIN sections ON capture = previous_file_id) o
FULL JOIN (FROM steps JOIN sections ON capture = file_id) n
    USING (site_id, url, file_id, previous_file_id, crn, sec)
WHERE (o.seats, o.students, o.meetings) IS DISTINCT FROM (n.seats, n.students, n.meetings)
