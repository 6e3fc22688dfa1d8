-- uses: current_record_rows
SELECT DISTINCT pub_id, title, record_id, repo_id, doi, filename, file_extension, file_size,
    embargo_release_date,
    concat('https://repo.example.org/content/', repo_id, '/', repo_id, '.pdf') AS file_url
FROM publications
JOIN current_record_rows USING (pub_id)
JOIN record_file USING (record_id)
WHERE filename IS NOT NULL AND source_url IS NOT NULL AND file_id NOT ILIKE '%/supp/%'
