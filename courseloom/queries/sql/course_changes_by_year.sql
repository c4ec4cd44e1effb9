-- uses: section_counts
WITH totals AS (
    SELECT site_id, term_id AS held, subject, number, count(*) AS n, sum(students)::BIGINT AS total
    FROM section_counts WHERE regexp_full_match(term_id, '[0-9]{6}') GROUP BY ALL
), terms AS (
    SELECT DISTINCT site_id, held FROM totals
), pairs AS (
    SELECT a.site_id, a.held AS term_id, b.held AS prior_id
    FROM terms a JOIN terms b ON a.site_id = b.site_id AND a.held[5:] = b.held[5:]
        AND try_cast(a.held[:4] AS INT) = try_cast(b.held[:4] AS INT) + 1
)
SELECT site_id, term_id, subject, number,
    CASE WHEN p.n IS NULL THEN 'new' WHEN c.n IS NULL THEN 'dropped' ELSE 'continued' END AS status,
    coalesce(c.n, 0) AS n_sections, coalesce(c.total, 0) AS students,
    coalesce(p.n, 0) AS prior_sections, coalesce(p.total, 0) AS prior_students,
    if(prior_students > 0, (students - prior_students) / prior_students, NULL) AS growth
FROM (FROM pairs JOIN totals USING (site_id) WHERE held = term_id) c
FULL JOIN (FROM pairs JOIN totals USING (site_id) WHERE held = prior_id) p
    USING (site_id, term_id, subject, number)
