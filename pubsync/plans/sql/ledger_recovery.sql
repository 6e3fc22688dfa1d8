WITH lost AS (
    SELECT *, [i.value FOR i IN identifiers IF starts_with(i.value, 'ark:/13030/')][1] AS ark
    FROM registry_record ANTI JOIN submission_ledger USING (registry_id)
    WHERE site_ownership_code = 'LBNLSCH'
)
SELECT registry_id, site_unique_id AS pub_id, date_first_submitted AS date_stamp, ark,
    CASE WHEN substr(ark, 12) NOT IN ('', 'None', 'Null') THEN substr(ark, 12) END AS repo_id,
    CASE WHEN doi NOT IN ('', 'None', 'Null') THEN doi END AS doi
FROM lost
