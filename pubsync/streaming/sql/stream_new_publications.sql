-- uses: chosen_new_works
SELECT pub_id, record_id, repo_id, doi, filename, file_size, file_url FROM chosen_new_works
