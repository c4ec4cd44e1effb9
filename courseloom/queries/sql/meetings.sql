-- The blocks that are real meetings, with their times in seconds since midnight.
-- uses: distinct_blocks
SELECT *, epoch(start_time::TIME)::BIGINT AS starts, epoch(end_time::TIME)::BIGINT AS ends
FROM distinct_blocks
WHERE crn IS NOT NULL AND sec IS NOT NULL AND contains('MTWRFSU', day)
    AND '00:00:00' < start_time AND start_time < end_time
