-- uses: audit_entries, comment_entries, registry_audit_lines, registry_comment_lines
WITH deposits AS (
    SELECT * FROM publication_record WHERE lower(rtrim(data_source, ' ')) = 'repository'
),
history (pub_id, turn, kind, ref_id, event_time, detail, line_no) AS (
    SELECT pub_id, 1, 'deposited', record_id, created_when, NULL::VARCHAR, 0 FROM deposits
    UNION ALL
    SELECT pub_id, 2, 'modified', record_id, modified_when, NULL, 0
    FROM deposits WHERE modified_when > created_when
    UNION ALL
    SELECT pub_id, 3, 'submitted', registry_id, date_stamp::TIMESTAMP, NULL, 0
    FROM submission_ledger
    UNION ALL
    SELECT pub_id, 4, 'audit', registry_id, make_timestamp(micros), line, line_no
    FROM submission_ledger
    JOIN audit_entries USING (registry_id) JOIN registry_audit_lines USING (registry_id, line_no)
    UNION ALL
    SELECT pub_id, 5, 'comment', registry_id,
        CASE WHEN regexp_full_match(date_added, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(date_added AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END,
        line, line_no
    FROM submission_ledger
    JOIN comment_entries USING (registry_id)
    JOIN registry_comment_lines USING (registry_id, line_no)
)
SELECT pub_id,
    (row_number() OVER (
        PARTITION BY pub_id ORDER BY event_time NULLS LAST, turn, ref_id, line_no))::INT AS step_no,
    kind, ref_id, event_time, detail
FROM history SEMI JOIN publications USING (pub_id)
