-- uses: keyed_records
SELECT *, count(*) OVER (PARTITION BY pub_id) - 1 AS superseded
FROM keyed_records
WHERE lower(rtrim(data_source, ' ')) = 'repository'
    AND created_when >= TIMESTAMP '2023-10-01 00:00:00'
    AND pub_id IN (SELECT pub_id FROM publications)
QUALIFY record_id = max(record_id) OVER (PARTITION BY pub_id)
