-- uses: section_counts
SELECT
    ['subject', 'term', 'site', 'all'][1 + bit_count(grouping(site_id, term_id, subject))] AS grain,
    site_id, term_id, subject, count(*) AS n_sections,
    sum(seats)::BIGINT AS seats, sum(students)::BIGINT AS students,
    sum(greatest(seats - students, 0))::BIGINT AS open_seats,
    count(*) FILTER (seats > 0 AND students >= seats) AS full_sections,
    if(sum(seats) > 0, sum(students) / sum(seats), NULL) AS fill_rate
FROM section_counts
GROUP BY ROLLUP (site_id, term_id, subject)
HAVING count(*) > 0
