-- uses: distinct_replies
SELECT stage, request_key, count(*) AS failures, min(received_at) AS failing_since,
    last(http_status ORDER BY reply_id) AS last_status
FROM distinct_replies failure
WHERE request_key IS NOT NULL AND NOT ok AND NOT EXISTS (
    FROM distinct_replies later
    WHERE later.stage = failure.stage AND later.request_key = failure.request_key
        AND later.ok AND later.reply_id > failure.reply_id)
GROUP BY stage, request_key
HAVING failures >= 3
