-- uses: prerequisite_edges
SELECT p.site_id, p.term_id, p.subject, p.number, needs_subject, needs_number,
    max(e.term_id) FILTER (e.term_id < p.term_id) AS last_offered,
    count(*) FILTER (e.term_id = p.term_id) > 0 AS offered_alongside
FROM prerequisite_edges p
SEMI JOIN enrollment USING (site_id, term_id, subject, number)
LEFT JOIN enrollment e
    ON e.site_id = p.site_id AND e.subject = needs_subject AND e.number = needs_number
GROUP BY ALL
