-- uses: meetings
SELECT * EXCLUDE (day), string_agg(day, '' ORDER BY strpos('MTWRFSU', day)) AS days
FROM (
    SELECT DISTINCT site_id, term_id, instructor, a.crn AS crn_a, a.sec AS sec_a, b.crn AS crn_b,
        b.sec AS sec_b, day
    FROM meetings a JOIN meetings b USING (site_id, term_id, instructor, day)
    WHERE (a.crn, a.sec) < (b.crn, b.sec) AND a.starts < b.ends AND b.starts < a.ends
        AND (a.building || a.room || b.building || b.room) IS NOT NULL
        AND (a.building != b.building OR a.room != b.room)
        AND lower(trim(instructor, ' ')) NOT IN ('', 'staff')
)
GROUP BY ALL
