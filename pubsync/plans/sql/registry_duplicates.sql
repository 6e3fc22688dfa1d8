SELECT registry_id, site_unique_id AS pub_id, l.registry_id IS NOT NULL AS in_ledger,
    first(registry_id) OVER (
        PARTITION BY site_unique_id ORDER BY in_ledger DESC, hidden_flag IS TRUE, registry_id
    ) AS keep_id,
    count(*) OVER (PARTITION BY site_unique_id) AS copies
FROM registry_record LEFT JOIN submission_ledger l USING (registry_id)
WHERE site_ownership_code = 'LBNLSCH' AND site_unique_id IS NOT NULL
QUALIFY registry_id != keep_id
