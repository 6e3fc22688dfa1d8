-- uses: last_replies
WITH checked AS (
    SELECT l.*,
        coalesce(doi IS NULL AND registry_doi IS NULL AND date_stamp >= DATE '2024-10-01', false)
            AS looked_up,
        CASE WHEN looked_up AND json_type(document, '$.doi') = 'VARCHAR'
            THEN nullif(document ->> '$.doi', 'None') END AS found
    FROM submission_ledger l
    LEFT JOIN last_replies r ON r.stage = 'record_lookup' AND r.request_key = l.registry_id
)
SELECT registry_id, doi, coalesce(found, registry_doi) AS registry_doi, looked_up,
    found IS NOT NULL AS backfilled
FROM checked
