-- uses: keyed_records, keyed_ledger
WITH leads AS (
    SELECT registry_id, r.pub_id AS candidate FROM keyed_ledger JOIN keyed_records r USING (doi_key)
    UNION
    SELECT registry_id, r.pub_id FROM keyed_ledger JOIN keyed_records r USING (repo_key)
)
SELECT registry_id, l.pub_id, count(candidate) AS candidates,
    CASE
        WHEN bool_or(candidate = l.pub_id) THEN 'confirmed'
        WHEN candidates = 1 THEN 'relink'
        WHEN candidates > 1 THEN 'ambiguous'
        WHEN count(p.pub_id) > 0 THEN 'unverified'
        ELSE 'orphan'
    END AS finding,
    CASE finding WHEN 'relink' THEN min(candidate) END AS suggested_pub_id
FROM submission_ledger l
LEFT JOIN (FROM leads WHERE candidate IN (SELECT pub_id FROM publications)) USING (registry_id)
LEFT JOIN publications p ON p.pub_id = l.pub_id
GROUP BY registry_id, l.pub_id
