-- uses: eligibility_verdicts, deposited_files, ledger_matches
SELECT date_trunc('month', embargo_release_date)::DATE AS release_month, count(*) AS works,
    sum(coalesce(file_size, 0))::BIGINT AS total_bytes,
    (sum(count(*)) OVER (ORDER BY release_month))::BIGINT AS cumulative_works
FROM (
    SELECT DISTINCT ON (pub_id) * FROM deposited_files
    ORDER BY pub_id, embargo_release_date NULLS FIRST, filename, file_size NULLS FIRST)
WHERE pub_id IN (SELECT pub_id FROM eligibility_verdicts WHERE verdict = 'embargo')
    AND pub_id NOT IN (SELECT pub_id FROM ledger_matches WHERE by_doi OR by_repo_id)
GROUP BY release_month
