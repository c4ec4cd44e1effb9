-- uses: usable_polls
SELECT site_id, term_id, subject, make_timestamp(epoch_us(polled_at))::DATE AS poll_date,
    count(*) AS n_polls, count(*) FILTER (is_full) AS n_full, avg(open_seats) AS mean_open_seats
FROM usable_polls
LEFT JOIN (SELECT site_id, term_id, crn, sec, min(subject) AS subject FROM enrollment GROUP BY ALL)
    USING (site_id, term_id, crn, sec)
GROUP BY ALL
