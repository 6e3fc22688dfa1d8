-- uses: metadata_outcomes, media_outcomes, distinct_replies
WITH times AS (SELECT reply_id, received_at FROM distinct_replies)
SELECT a.reply_id, a.pub_id, accepted_id AS registry_id, a.received_at AS accepted_at,
    count(u.reply_id) AS uploads,
    min(u.received_at) FILTER (u.success) AS stored_at,
    CASE WHEN stored_at IS NOT NULL THEN 'stored' WHEN uploads > 0 THEN 'failed' ELSE 'missing'
    END AS followup
FROM (FROM metadata_outcomes JOIN times USING (reply_id) WHERE stage = 'metadata_create') a
LEFT JOIN (FROM media_outcomes JOIN times USING (reply_id) WHERE stage = 'media_create') u
    ON u.registry_id = accepted_id
    AND u.received_at BETWEEN a.received_at AND a.received_at + INTERVAL 10 MINUTE
WHERE accepted_id IS NOT NULL
GROUP BY a.reply_id, a.pub_id, accepted_id, a.received_at
