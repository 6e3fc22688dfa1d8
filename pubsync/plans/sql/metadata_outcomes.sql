-- uses: distinct_replies
SELECT reply_id, stage, pub_id, registry_id, http_status,
    document IS NOT NULL AS is_json,
    is_json AND ok AS success,
    CASE WHEN success AND json_type(document, '$.registry_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.registry_id' AS BIGINT) END AS accepted_id
FROM distinct_replies
WHERE stage IN ('metadata_create', 'metadata_replace')
