WITH compared AS (
    SELECT registry_id, coalesce(pub_id, site_unique_id) AS pub_id, site_ownership_code AS site,
        l.registry_id IS NOT NULL AS in_ledger, r.registry_id IS NOT NULL AS in_registry,
        media_id IS NOT NULL AND media_id_deleted IS NOT TRUE AS claimed,
        coalesce(len([m FOR m IN media IF len(m.files) > 0]) > 0, false) AS held
    FROM submission_ledger l FULL JOIN registry_record r USING (registry_id)
)
SELECT registry_id, pub_id,
    CASE
        WHEN NOT in_registry THEN 'missing_in_registry'
        WHEN NOT in_ledger THEN 'missing_in_ledger'
        WHEN site IS DISTINCT FROM 'LBNLSCH' THEN 'other_site'
        WHEN claimed AND NOT held THEN 'file_missing'
        WHEN held AND NOT claimed THEN 'file_unrecorded'
        ELSE 'ok'
    END AS finding
FROM compared
WHERE in_ledger OR site = 'LBNLSCH'
