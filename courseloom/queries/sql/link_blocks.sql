-- uses: distinct_sections, distinct_blocks
SELECT * FROM distinct_sections JOIN distinct_blocks USING (site_id, term_id, crn, sec)
