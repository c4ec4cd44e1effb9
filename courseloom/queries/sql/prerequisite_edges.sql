-- A code is a run of capitals, one space and a run of digits, where runs are as long as possible.
WITH pieces AS (
    SELECT *, regexp_extract_all(
        regexp_extract(description, '(?s)[Pp][Rr][Ee][Rr][Ee][Qq][Uu][Ii][Ss][Ii][Tt][Ee](.*)', 1),
        '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS runs
    FROM course_desc WHERE subject != '' AND number != ''
), named AS (
    SELECT site_id, term_id, subject, number, unnest([
        {'needs_subject': runs[i], 'needs_number': runs[i + 2]} FOR i IN range(1, len(runs))
        IF regexp_full_match(runs[i] || runs[i + 1] || runs[i + 2], '[A-Z]{2,4} [0-9]{4}')
    ], recursive := true)
    FROM pieces
)
SELECT DISTINCT *, EXISTS (
    FROM course_desc d WHERE d.site_id = n.site_id AND d.term_id = n.term_id
        AND d.subject = n.needs_subject AND d.number = n.needs_number
) AS listed
FROM named n
