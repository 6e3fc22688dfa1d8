SELECT registry_id, line_no::INT AS line_no, entry.*,
    CASE WHEN regexp_full_match(entry.audit_date, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
        THEN epoch_us(try_cast(entry.audit_date AS TIMESTAMPTZ)) END AS micros
FROM (
    SELECT registry_id, unnest(audit_logs) AS entry, unnest(range(len(audit_logs))) AS line_no
    FROM registry_record)
