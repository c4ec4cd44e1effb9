-- uses: meetings
WITH sized AS (
    SELECT *,
        coalesce(max(current_enrollment) OVER (PARTITION BY site_id, term_id, crn, sec), 0) AS size,
        row_number() OVER (PARTITION BY site_id, term_id, crn, sec, instructor) = 1 AS is_first
    FROM enrollment WHERE crn IS NOT NULL AND sec IS NOT NULL
), pieces AS (
    SELECT *, sum(step) OVER in_order > 0 AS busy, lead(moment) OVER in_order - moment AS seconds
    FROM (SELECT *, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM meetings)
    WINDOW in_order AS (PARTITION BY site_id, term_id, instructor, day ORDER BY moment)
), weeks AS (
    SELECT site_id, term_id, instructor, sum(seconds)::BIGINT AS seconds,
        count(DISTINCT day) AS n_days
    FROM pieces WHERE busy GROUP BY ALL
)
SELECT site_id, term_id, instructor, count(DISTINCT (crn, sec)) AS n_sections,
    count(DISTINCT (subject, number))
        FILTER (subject IS NOT NULL AND number IS NOT NULL) AS n_courses,
    (sum(size) FILTER (is_first))::BIGINT AS students,
    coalesce(seconds, 0) AS weekly_seconds, coalesce(n_days, 0) AS teaching_days
FROM sized LEFT JOIN weeks USING (site_id, term_id, instructor)
WHERE lower(trim(instructor, ' ')) NOT IN ('', 'staff')
GROUP BY ALL
