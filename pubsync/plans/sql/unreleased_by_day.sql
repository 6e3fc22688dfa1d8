-- uses: audit_entries
WITH records AS (
    SELECT date_first_submitted AS submitted_on,
        CASE WHEN logged IS NOT NULL THEN greatest(logged, submitted_on) END AS released_on
    FROM registry_record LEFT JOIN (
        SELECT registry_id, make_timestamp(min(micros))::DATE AS logged
        FROM audit_entries WHERE type = 'RELEASE' GROUP BY registry_id
    ) USING (registry_id)
    WHERE site_ownership_code = 'LBNLSCH' AND date_first_submitted >= DATE '2024-10-01'
)
SELECT day::DATE AS report_day,
    count(*) FILTER (submitted_on = day) AS submitted,
    count(*) FILTER (released_on = day) AS released,
    count(submitted_on) FILTER (released_on IS NULL OR released_on > day) AS waiting
FROM range(DATE '2024-10-01', DATE '2025-09-15', INTERVAL 1 DAY) calendar (day)
LEFT JOIN records ON submitted_on <= day
GROUP BY day
