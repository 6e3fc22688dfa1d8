-- uses: distinct_replies
WITH usable AS (
    SELECT registry_id, arg_max(document, reply_id) AS document FROM distinct_replies
    WHERE stage = 'record_lookup' AND registry_id IS NOT NULL AND http_status = 200
        AND json_type(document) = 'OBJECT'
    GROUP BY registry_id
), refreshed AS (
    SELECT registry_id,
        if(json_type(document, '$.doi') IN ('VARCHAR', 'NULL'), document ->> '$.doi', doi) AS doi,
        if(json_type(document, '$.workflow_status') IN ('VARCHAR', 'NULL'),
            document ->> '$.workflow_status', workflow_status) AS workflow_status,
        if(json_type(document, '$.hidden_flag') IN ('BOOLEAN', 'NULL'),
            (document ->> '$.hidden_flag') = 'true', hidden_flag) AS hidden_flag
    FROM registry_record FULL JOIN usable USING (registry_id)
)
SELECT fresh.*,
    CASE
        WHEN stored.registry_id IS NULL THEN 'inserted'
        WHEN fresh.doi IS DISTINCT FROM stored.doi
            OR fresh.workflow_status IS DISTINCT FROM stored.workflow_status
            OR fresh.hidden_flag IS DISTINCT FROM stored.hidden_flag THEN 'updated'
        ELSE 'unchanged'
    END AS effect
FROM refreshed fresh LEFT JOIN registry_record stored ON stored.registry_id = fresh.registry_id
