-- uses: clean_records
SELECT site_id, term_id, count(*) AS n_rows, count(*) - any_value(n_distinct) AS repeated,
    count(*) FILTER (subject IS NULL OR number IS NULL OR title IS NULL) AS no_course_key,
    count(*) FILTER (crn IS NULL OR sec IS NULL) AS no_section_key,
    count(*) FILTER (NOT start_ok OR NOT end_ok) AS bad_time,
    count(*) FILTER (typed_days IS NULL OR replace(typed_days, ' ', '') = '') AS no_days,
    count(*) FILTER (translate(typed_days, ' MTWRFSU', '') != '') AS odd_days,
    count(*) FILTER (current_enrollment > max_enrollment) AS overfull
FROM clean_records
JOIN (
    SELECT site_id, term_id, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM enrollment) GROUP BY ALL
) USING (site_id, term_id)
GROUP BY ALL
