-- uses: new_publications
SELECT DISTINCT ON (pub_id) * FROM new_publications
ORDER BY pub_id, filename, file_size NULLS FIRST
