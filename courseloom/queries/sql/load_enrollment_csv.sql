-- uses: accepted_downloads, bind_enrollment_columns, current_captures
SELECT site_id, url, r.*
FROM accepted_downloads JOIN bind_enrollment_columns r USING (file_id)
WHERE file_id IN (SELECT capture_id FROM current_captures WHERE kind = 'csv')
