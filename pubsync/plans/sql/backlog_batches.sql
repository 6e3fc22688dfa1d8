-- uses: chosen_new_works
SELECT pub_id, ahead // 200 + 1 AS batch_no, (ahead % 200 + 1)::INT AS place,
    (sum(coalesce(file_size, 0)) OVER (PARTITION BY ahead // 200))::BIGINT AS batch_bytes
FROM (SELECT *, row_number() OVER (ORDER BY pub_id) - 1 AS ahead FROM chosen_new_works)
