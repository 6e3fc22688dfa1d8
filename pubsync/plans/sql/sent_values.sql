-- uses: current_records, citation_fields
SELECT pub_id, concat('ark:/13030/', repo_id) AS ark,
    CASE WHEN repo_id NOT IN ('', 'None', 'Null') THEN repo_id END AS repo_id,
    CASE WHEN doi NOT IN ('', 'None', 'Null') THEN doi END AS doi,
    report_number, modified_when AS sent_modified_when
FROM current_records JOIN citation_fields USING (pub_id)
