-- uses: clean_records
SELECT days, start_time, end_time, count(*) AS est_rows
FROM clean_records
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM enrollment)
