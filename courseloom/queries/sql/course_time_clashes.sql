-- uses: meetings, section_counts
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, term_id, subject, number) AS n
    FROM section_counts
), timed AS (
    FROM sized JOIN meetings USING (site_id, term_id, crn, sec)
)
SELECT site_id, term_id, subject, a.number AS number_a, b.number AS number_b, a.n * b.n AS n_pairs,
    count(DISTINCT (a.crn, a.sec, b.crn, b.sec)) AS n_clashing, n_clashing = n_pairs AS unavoidable
FROM timed a JOIN timed b USING (site_id, term_id, subject, day)
WHERE a.number < b.number AND a.starts < b.ends AND b.starts < a.ends
GROUP BY site_id, term_id, subject, a.number, b.number, a.n, b.n
