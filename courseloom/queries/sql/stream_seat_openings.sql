-- uses: usable_polls
WITH marked AS (
    SELECT *, 1 + coalesce(max(place) FILTER (NOT is_full) OVER (
        PARTITION BY site_id, term_id, crn, sec ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run_start
    FROM usable_polls
)
SELECT p.poll_id, site_id, term_id, crn, sec, p.polled_at AS opened_at, p.open_seats,
    f.polled_at AS full_since
FROM marked p JOIN usable_polls f USING (site_id, term_id, crn, sec)
WHERE f.place = p.run_start AND p.run_start < p.place AND p.open_seats > 0
