WITH RECURSIVE coded AS (
    SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY term_id) AS term_no,
        min(term_id) OVER course AS first_term, max(term_id) OVER course AS last_term
    FROM course_desc WHERE subject != '' AND number != ''
    WINDOW course AS (PARTITION BY site_id, subject, number)
), links AS (
    SELECT DISTINCT site_id, subject, unnest([a.number, b.number]) AS number,
        unnest([b.number, a.number]) AS other
    FROM coded a JOIN coded b USING (site_id, subject, description)
    WHERE description != '' AND a.term_id = a.last_term AND b.term_id = b.first_term
        AND b.term_no = a.term_no + 1
), connected AS (
    SELECT DISTINCT site_id, subject, number, [first_term, number] AS member FROM coded
    UNION
    SELECT site_id, subject, other, member FROM connected
    JOIN links USING (site_id, subject, number)
)
SELECT site_id, subject, number, first_term, last_term, min(member)[2] AS origin_number,
    count(*) AS lineage_size
FROM connected
JOIN (SELECT DISTINCT site_id, subject, number, first_term, last_term FROM coded)
    USING (site_id, subject, number)
GROUP BY ALL
