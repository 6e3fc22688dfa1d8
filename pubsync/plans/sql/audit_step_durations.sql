-- uses: audit_entries
SELECT from_type, to_type, count(*) AS moves, count(DISTINCT registry_id) AS records,
    list_sort(list(millis))[(moves + 1) // 2] AS median_ms,
    list_sort(list(millis))[(9 * moves + 9) // 10] AS p90_ms,
    max(millis) AS max_ms
FROM (
    SELECT registry_id, lag(type) OVER steps AS from_type, type AS to_type,
        micros // 1000 - lag(micros // 1000) OVER steps AS millis
    FROM audit_entries
    WHERE type IS NOT NULL AND micros IS NOT NULL
    WINDOW steps AS (PARTITION BY registry_id ORDER BY micros, line_no))
WHERE from_type IS NOT NULL
GROUP BY from_type, to_type
