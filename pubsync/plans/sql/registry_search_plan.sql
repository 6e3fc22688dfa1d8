WITH RECURSIVE days AS (
    SELECT date_first_submitted - DATE '2024-06-01' AS day
    FROM registry_record
    WHERE site_ownership_code = 'LBNLSCH' AND date_first_submitted >= DATE '2024-06-01'
),
halves (start, width, records) AS (
    SELECT 0, 1 << 22, (SELECT count(*) FROM days)
    UNION ALL
    SELECT half, width // 2,
        (SELECT count(*) FROM days WHERE day >= half AND day < half + width // 2)
    FROM (SELECT *, unnest([start, start + width // 2]) AS half FROM halves)
    WHERE records > 100 AND width > 1
)
SELECT DATE '2024-06-01' + start AS first_day,
    DATE '2024-06-01' + (lead(start) OVER (ORDER BY start) - 1) AS last_day,
    records, greatest((records + 99) // 100, 1) AS pages
FROM halves
WHERE (records <= 100 OR width = 1) AND (records > 0 OR start = 0)
