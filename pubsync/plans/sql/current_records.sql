-- uses: current_record_rows
SELECT pub_id, record_id, repo_id, doi, created_when, modified_when, superseded
FROM current_record_rows
