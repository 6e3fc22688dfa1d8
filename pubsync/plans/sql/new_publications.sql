-- uses: eligible_files
SELECT * EXCLUDE (verdict) FROM eligible_files WHERE verdict = 'new'
