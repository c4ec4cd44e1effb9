-- uses: meetings
SELECT site_id, term_id, building, room, day, a.crn AS crn_a, a.sec AS sec_a, b.crn AS crn_b,
    b.sec AS sec_b,
    max(least(a.ends, b.ends) - greatest(a.starts, b.starts)) AS overlap_seconds,
    bool_or((a.starts = b.starts AND a.ends = b.ends
        AND a.instructor = b.instructor) IS TRUE) AS same_class
FROM meetings a JOIN meetings b USING (site_id, term_id, building, room, day)
WHERE (a.crn, a.sec) < (b.crn, b.sec) AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
