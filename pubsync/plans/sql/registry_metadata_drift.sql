-- uses: current_record_rows, product_fields
WITH compared AS (
    SELECT registry_id, l.pub_id, unnest([
        {'field_name': 'title', 'source_value': p.title, 'registry_value': r.title,
            'expected': trim(regexp_replace(lower(p.title), '[ \t\r\n]+', ' ', 'g'), ' '),
            'found': trim(regexp_replace(lower(r.title), '[ \t\r\n]+', ' ', 'g'), ' ')},
        {'field_name': 'doi', 'source_value': c.doi, 'registry_value': r.doi,
            'expected': c.doi_key, 'found': lower(rtrim(r.doi, ' '))},
        {'field_name': 'product_type', 'source_value': f.product_type,
            'registry_value': r.product_type, 'expected': f.product_type, 'found': r.product_type}
    ], recursive := true)
    FROM submission_ledger l
    JOIN registry_record r USING (registry_id)
    JOIN publications p USING (pub_id)
    JOIN current_record_rows c USING (pub_id)
    JOIN product_fields f USING (pub_id)
)
SELECT registry_id, field_name, pub_id, source_value, registry_value
FROM compared
WHERE expected IS NOT NULL AND expected IS DISTINCT FROM found
