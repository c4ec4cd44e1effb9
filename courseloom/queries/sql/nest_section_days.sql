-- uses: nest_blocks
SELECT * EXCLUDE (day, blocks), list(struct_pack(day, blocks) ORDER BY day) AS days
FROM nest_blocks
GROUP BY ALL
