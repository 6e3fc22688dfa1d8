-- uses: eligibility_verdicts, deposited_files
SELECT d.pub_id, d.title, p.pub_type, d.record_id, d.repo_id, d.doi, r.modified_when, filename,
    file_extension, file_size, file_url, verdict
FROM deposited_files d
JOIN eligibility_verdicts USING (pub_id)
JOIN publications p USING (pub_id)
JOIN publication_record r ON r.record_id = d.record_id
WHERE due AND (embargo_release_date IS NULL OR embargo_release_date < DATE '2025-09-15')
GROUP BY ALL
