-- uses: submit_new_publications, submit_metadata_updates, submit_media_updates
SELECT registry_id, d.pub_id, d.date_stamp, d.ark, d.repo_id, d.doi, d.registry_doi,
    d.report_number, d.sent_modified_when, m.sent_filename, m.sent_size, m.media_response_code,
    m.media_id, m.media_file_id, m.media_id_deleted
FROM submit_metadata_updates d JOIN submit_media_updates m USING (registry_id)
UNION ALL BY NAME
SELECT * FROM submit_new_publications ANTI JOIN submission_ledger USING (registry_id)
