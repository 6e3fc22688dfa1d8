-- uses: flagged_records
SELECT 'SV Status' AS problem, count(*) AS records FROM flagged_records WHERE problem = 'SV Status'
UNION ALL
SELECT 'Hidden', count(*) FROM flagged_records WHERE problem = 'Hidden'
UNION ALL
SELECT 'Total', count(*) FROM flagged_records
