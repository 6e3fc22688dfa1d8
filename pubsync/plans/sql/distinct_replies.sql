SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
    if(stage = 'metadata_create', pub_id, registry_id) AS request_key,
    coalesce(http_status < 300, false) AS ok
FROM (SELECT DISTINCT * FROM registry_reply)
