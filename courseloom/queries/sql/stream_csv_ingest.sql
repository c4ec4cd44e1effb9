-- uses: accepted_downloads, bind_enrollment_columns
SELECT site_id, url, r.*
FROM accepted_downloads JOIN bind_enrollment_columns r USING (file_id)
WHERE next_file_id IS NULL
