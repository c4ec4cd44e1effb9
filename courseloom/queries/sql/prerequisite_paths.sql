-- Every course that a course reaches, itself included if it is on a cycle, by breadth-first search.
-- uses: prerequisite_edges
WITH RECURSIVE edges AS (
    SELECT site_id, term_id, [subject, number] AS src, [needs_subject, needs_number] AS dst
    FROM prerequisite_edges
), search AS (
    SELECT site_id, term_id, src, 1 AS hops, list(dst) AS frontier, list(dst) AS seen FROM edges
    GROUP BY ALL
    UNION ALL
    SELECT s.site_id, s.term_id, s.src, hops + 1, list(DISTINCT dst), seen || list(DISTINCT dst)
    FROM (SELECT *, unnest(frontier) AS via FROM search) s
    JOIN edges e ON e.site_id = s.site_id AND e.term_id = s.term_id AND e.src = via
    WHERE NOT list_contains(seen, dst)
    GROUP BY s.site_id, s.term_id, s.src, hops, seen
)
SELECT site_id, term_id, src, unnest(frontier) AS dst, hops FROM search
