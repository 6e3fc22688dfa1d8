-- uses: audit_entries
SELECT registry_id, line_no, format('[{}] [{}] [{}] :: {}',
    coalesce(replace(string_split(string_split(audit_date, '+')[1], '.')[1], 'T', ' '), 'None'),
    coalesce(type, 'None'), coalesce(status, 'None'),
    coalesce(list_aggregate(messages, 'string_agg', ';'), '')) AS line
FROM audit_entries
