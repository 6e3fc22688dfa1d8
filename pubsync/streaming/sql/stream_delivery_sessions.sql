-- uses: distinct_replies
WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY stage ORDER BY received_at)
        + INTERVAL 30 MINUTE AS begins
    FROM distinct_replies
)
SELECT stage, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS replies,
    count(*) FILTER (http_status < 300) AS ok
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY stage ORDER BY received_at) AS session
    FROM paused)
GROUP BY stage, session
