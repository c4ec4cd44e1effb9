-- uses: clean_records
SELECT DISTINCT site_id, term_id, crn, sec, building, room, instructor, start_time, end_time, day
FROM clean_records, unnest(regexp_extract_all(days, '(?s).')) AS letters(day)
