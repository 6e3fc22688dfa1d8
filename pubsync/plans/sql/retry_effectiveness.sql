-- uses: distinct_replies
SELECT stage, attempt_no::INT AS attempt_no, count(*) AS attempts,
    count(*) FILTER (succeeded) AS ok,
    count(*) FILTER (succeeded AND ok_so_far = 1) AS first_ok,
    avg(wait) / 1e6 AS mean_wait_seconds
FROM (
    SELECT stage, ok AS succeeded, row_number() OVER request AS attempt_no,
        sum(ok::INT) OVER request AS ok_so_far,
        epoch_us(received_at) - epoch_us(lag(received_at) OVER request) AS wait
    FROM distinct_replies
    WINDOW request AS (PARTITION BY stage, pub_id, registry_id ORDER BY reply_id))
GROUP BY ALL
