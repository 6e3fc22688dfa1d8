-- uses: distinct_replies
SELECT * FROM distinct_replies
WHERE request_key IS NOT NULL
QUALIFY reply_id = max(reply_id) OVER (PARTITION BY stage, request_key)
