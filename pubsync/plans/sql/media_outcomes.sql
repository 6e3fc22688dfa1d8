-- uses: distinct_replies
SELECT reply_id, stage, registry_id,
    CASE WHEN document IS NOT NULL THEN http_status END AS media_response_code,
    coalesce(media_response_code < 300, false) AS success,
    CASE WHEN success AND json_type(document, '$.files[0].media_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.files[0].media_id' AS BIGINT) END AS media_id,
    CASE WHEN success AND json_type(document, '$.files[0].media_file_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.files[0].media_file_id' AS BIGINT) END AS media_file_id,
    CASE
        WHEN media_response_code = 404 THEN 'tombstone'
        WHEN media_response_code = 409 OR http_status IS NULL THEN 'skip'
        ELSE 'record'
    END AS update_action
FROM distinct_replies
WHERE stage IN ('media_create', 'media_replace')
