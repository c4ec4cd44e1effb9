-- uses: section_counts
SELECT site_id, term_id,
    (row_number() OVER (
        PARTITION BY site_id, term_id
        ORDER BY sum(students) / sum(seats) DESC, sum(students) DESC, subject, number
    ))::INT AS place,
    subject, number, sum(seats)::BIGINT AS seats, sum(students)::BIGINT AS students,
    sum(students) / sum(seats) AS fill_rate
FROM section_counts
WHERE seats > 0
GROUP BY site_id, term_id, subject, number
QUALIFY place <= 10
