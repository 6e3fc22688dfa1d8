-- uses: keyed_records
WITH RECURSIVE known AS (
    FROM keyed_records SEMI JOIN publications USING (pub_id)
), links (a, b) AS (
    SELECT x.pub_id, y.pub_id FROM known x JOIN known y USING (doi_key)
    UNION
    SELECT x.pub_id, y.pub_id FROM known x JOIN known y USING (repo_key)
), reached (pub_id, origin) AS (
    SELECT pub_id, pub_id FROM publications
    UNION
    SELECT b, origin FROM reached JOIN links ON a = pub_id WHERE origin < b
), members AS (
    SELECT pub_id, min(origin) AS cluster_id, count(registry_id) > 0 AS reported
    FROM reached LEFT JOIN submission_ledger USING (pub_id) GROUP BY pub_id
)
SELECT pub_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    bool_or(reported) OVER (PARTITION BY cluster_id) AS cluster_reported
FROM members
