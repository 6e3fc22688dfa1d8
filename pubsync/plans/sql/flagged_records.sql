WITH recent AS (
    SELECT * FROM registry_record
    WHERE site_ownership_code = 'LBNLSCH' AND date_first_submitted >= DATE '2024-10-01'
)
SELECT 'SV Status' AS problem, * FROM recent WHERE workflow_status = 'SV'
UNION ALL
SELECT 'Hidden', * FROM recent WHERE hidden_flag
