-- uses: reporting_run
WITH ledgers AS (
    SELECT * REPLACE (strftime(sent_modified_when, '%Y-%m-%d %H:%M:%S.%f') AS sent_modified_when)
    FROM (
        SELECT 'old' AS side, * FROM submission_ledger
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM reporting_run)
), cells AS (
    UNPIVOT (SELECT side, registry_id, COLUMNS(* EXCLUDE (side, registry_id))::VARCHAR FROM ledgers)
    ON COLUMNS(* EXCLUDE (side, registry_id)) INTO NAME column_name VALUE text
)
SELECT registry_id, column_name,
    if(registry_id IN (SELECT registry_id FROM submission_ledger), 'update', 'insert') AS effect,
    max(text) FILTER (side = 'old') AS old_value,
    max(text) FILTER (side = 'new') AS new_value
FROM cells
GROUP BY registry_id, column_name
HAVING old_value IS DISTINCT FROM new_value
