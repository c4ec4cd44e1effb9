WITH texts AS (
    SELECT site_id, subject, number, term_id,
        first(description ORDER BY length(description) DESC, description) AS description
    FROM course_desc WHERE subject != '' AND number != '' GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, subject, number ORDER BY term_id)
        - row_number()
            OVER (PARTITION BY site_id, subject, number, description ORDER BY term_id) AS run
    FROM texts
)
SELECT site_id, subject, number, (row_number() OVER in_time)::INT AS version, description,
    min(term_id) AS first_term, max(term_id) AS last_term, count(*) AS n_terms,
    lead(min(term_id)) OVER in_time AS replaced_in
FROM runs
GROUP BY site_id, subject, number, description, run
WINDOW in_time AS (PARTITION BY site_id, subject, number ORDER BY min(term_id))
