-- uses: prerequisite_paths
SELECT site_id, term_id, src[1] AS subject, src[2] AS number, dst[1] AS needs_subject,
    dst[2] AS needs_number, hops
FROM prerequisite_paths
WHERE src != dst
