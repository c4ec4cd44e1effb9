-- uses: prerequisite_paths
WITH RECURSIVE cyclic AS (
    SELECT site_id, term_id, dst FROM prerequisite_paths WHERE src = dst
), endless AS (
    SELECT site_id, term_id, src AS node, bool_or(src = dst) AS on_cycle
    FROM prerequisite_paths SEMI JOIN cyclic USING (site_id, term_id, dst) GROUP BY ALL
), walks AS (
    SELECT site_id, term_id, node, node AS tip, 0 AS depth
    FROM (SELECT DISTINCT site_id, term_id, unnest([src, dst]) AS node FROM prerequisite_paths)
    ANTI JOIN endless USING (site_id, term_id, node)
    UNION
    SELECT site_id, term_id, node, dst, depth + 1
    FROM walks JOIN prerequisite_paths USING (site_id, term_id) WHERE hops = 1 AND src = tip
)
SELECT site_id, term_id, node[1] AS subject, node[2] AS number, max(depth) AS depth,
    false AS on_cycle
FROM walks GROUP BY ALL
UNION ALL
SELECT site_id, term_id, node[1], node[2], NULL, on_cycle FROM endless
