-- uses: distinct_sections, distinct_blocks
SELECT s.*, b.day,
    list(struct_pack(b.crn, b.sec, building, room, instructor, start_time, end_time)
        ORDER BY building NULLS FIRST, room NULLS FIRST, instructor NULLS FIRST,
            start_time, end_time
    ) AS blocks
FROM distinct_sections s LEFT JOIN distinct_blocks b USING (site_id, term_id, crn, sec)
GROUP BY ALL
