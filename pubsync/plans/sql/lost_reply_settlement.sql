-- uses: metadata_outcomes
WITH works AS (
    SELECT pub_id, min(accepted_id) AS answered_id,
        count(*) FILTER (
            accepted_id IS NULL AND (http_status IS NULL OR http_status < 300 OR http_status >= 500)
        ) AS doubtful
    FROM metadata_outcomes
    WHERE stage = 'metadata_create' AND pub_id IS NOT NULL
    GROUP BY pub_id
),
held AS (
    SELECT site_unique_id AS pub_id, count(*) AS records, min(registry_id) AS recorded_id,
        min(registry_id) FILTER (registry_id NOT IN (SELECT registry_id FROM submission_ledger))
            AS found_id
    FROM registry_record
    WHERE site_ownership_code = 'LBNLSCH'
    GROUP BY site_unique_id
)
SELECT pub_id, doubtful, coalesce(records, 0) AS records,
    CASE
        WHEN answered_id IS NOT NULL THEN 'answered'
        WHEN found_id IS NOT NULL THEN 'found'
        WHEN recorded_id IS NOT NULL THEN 'recorded'
        ELSE 'resend'
    END AS settlement,
    coalesce(answered_id, found_id, recorded_id) AS registry_id
FROM works LEFT JOIN held USING (pub_id)
WHERE doubtful > 0
