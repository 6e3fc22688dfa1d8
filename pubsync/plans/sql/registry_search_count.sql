SELECT grouping(workflow_status) = 1 AS is_total, workflow_status, count(*) AS records
FROM registry_record
WHERE site_ownership_code = 'LBNLSCH' AND date_first_submitted >= DATE '2024-06-01'
GROUP BY ROLLUP (workflow_status)
