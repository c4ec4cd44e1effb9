-- uses: meetings, section_counts
WITH picked AS (
    SELECT site_id, term_id, subject, number,
        row_number() OVER (
            PARTITION BY site_id, term_id ORDER BY count(*) DESC, subject, number
        ) AS place
    FROM section_counts GROUP BY site_id, term_id, subject, number QUALIFY place <= 3
), picks AS (
    SELECT site_id, term_id, place, subject || ' ' || number AS code, crn, sec,
        row_number() OVER (ORDER BY site_id, term_id, place, crn, sec) AS pick
    FROM picked JOIN section_counts USING (site_id, term_id, subject, number)
), timed AS (
    FROM picks JOIN meetings USING (site_id, term_id, crn, sec)
), clashes AS (
    SELECT DISTINCT a.pick AS low, b.pick AS high
    FROM timed a JOIN timed b USING (site_id, term_id, day)
    WHERE a.place < b.place AND a.starts < b.ends AND b.starts < a.ends
)
SELECT site_id, term_id, [a.code, b.code, c.code] AS basket, count(*) AS n_schedules,
    count(*) FILTER (ab.low IS NULL AND ac.low IS NULL AND bc.low IS NULL) AS n_conflict_free
FROM (FROM picks WHERE place = 1) a
JOIN (FROM picks WHERE place = 2) b USING (site_id, term_id)
JOIN (FROM picks WHERE place = 3) c USING (site_id, term_id)
LEFT JOIN clashes ab ON ab.low = a.pick AND ab.high = b.pick
LEFT JOIN clashes ac ON ac.low = a.pick AND ac.high = c.pick
LEFT JOIN clashes bc ON bc.low = b.pick AND bc.high = c.pick
GROUP BY ALL
