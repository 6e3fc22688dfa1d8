-- uses: distinct_replies
SELECT stage,
    if(json_type(error, '$.field') = 'VARCHAR', error ->> '$.field', '') AS field_name,
    if(json_type(error, '$.detail') = 'VARCHAR',
        regexp_replace(error ->> '$.detail', '[0-9]+', '#', 'g'), '') AS message,
    count(*) AS errors, count(DISTINCT reply_id) AS replies,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT *, unnest(json_extract(document, '$.errors[*]')) AS error
    FROM distinct_replies WHERE http_status BETWEEN 400 AND 499)
GROUP BY ALL
