-- Enrollment records with their times and days as the catalog shows them.
SELECT * REPLACE (
    if(start_ok, try_cast(trim(start_time) AS TIME)::VARCHAR, '00:00:00') AS start_time,
    if(end_ok, try_cast(trim(end_time) AS TIME)::VARCHAR, '00:00:00') AS end_time,
    if(regexp_matches(days, '[^ ]'), replace(days, ' ', ''), 'X') AS days
)
FROM (
    SELECT *, days AS typed_days,
        ' *([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2} *' AS clock_pattern,
        regexp_full_match(start_time, clock_pattern) IS TRUE AS start_ok,
        regexp_full_match(end_time, clock_pattern) IS TRUE AS end_ok
    FROM enrollment
)
