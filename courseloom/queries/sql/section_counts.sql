-- The fully keyed sections with their largest counts.
SELECT site_id, term_id, subject, number, crn, sec,
    coalesce(max(max_enrollment), 0) AS seats, coalesce(max(current_enrollment), 0) AS students
FROM enrollment
WHERE subject IS NOT NULL AND number IS NOT NULL AND crn IS NOT NULL AND sec IS NOT NULL
GROUP BY ALL
