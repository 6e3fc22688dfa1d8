-- uses: keyed_ledger
WITH RECURSIVE links (a, b) AS (
    SELECT x.registry_id, y.registry_id FROM keyed_ledger x JOIN keyed_ledger y USING (pub_id)
    UNION
    SELECT x.registry_id, y.registry_id FROM keyed_ledger x JOIN keyed_ledger y USING (doi_key)
    UNION
    SELECT x.registry_id, y.registry_id FROM keyed_ledger x JOIN keyed_ledger y USING (repo_key)
), reached (registry_id, origin) AS (
    SELECT registry_id, registry_id FROM submission_ledger
    UNION
    SELECT b, origin FROM reached JOIN links ON a = registry_id WHERE origin < b
)
SELECT registry_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
    registry_id != cluster_id AS is_repeat
FROM reached GROUP BY registry_id
