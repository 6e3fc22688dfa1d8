SELECT registry_id, pub_id, doi, substr(ark, 12) AS repo_id,
    date_trunc('millisecond', sent_modified_when) AS sent_modified_when, sent_filename, sent_size,
    media_response_code, media_id, media_file_id,
    nullif(media_id_deleted, false) AS media_id_deleted
FROM submission_ledger
