-- uses: distinct_replies
SELECT date_trunc('hour', received_at) AS hour_start, stage, count(*) AS replies,
    count(*) FILTER (http_status < 300) AS ok,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL OR http_status >= 500) AS faults,
    count(*) FILTER (http_status BETWEEN 300 AND 499 AND http_status != 429) AS refused,
    5 * faults >= replies AS outage
FROM distinct_replies
GROUP BY hour_start, stage
