-- uses: flagged_records, registry_record_urls, registry_audit_lines, registry_comment_lines
SELECT problem, registry_id,
    'https://registry.example.org/record/' || registry_id AS record_url,
    'https://doi.example.org/' || doi AS doi_url,
    urls, coalesce(audit.lines, []) AS audit_lines, coalesce(thread.lines, []) AS comment_lines
FROM flagged_records
JOIN registry_record_urls USING (registry_id)
LEFT JOIN (
    SELECT registry_id, list(line ORDER BY line_no) AS lines FROM registry_audit_lines GROUP BY 1
) audit USING (registry_id)
LEFT JOIN (
    SELECT registry_id, list(line ORDER BY line_no) AS lines FROM registry_comment_lines GROUP BY 1
) thread USING (registry_id)
