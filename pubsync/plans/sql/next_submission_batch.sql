-- uses: chosen_submissions
SELECT submission_type,
    (row_number() OVER (PARTITION BY submission_type ORDER BY pub_id, registry_id))::INT AS place,
    pub_id, registry_id, filename,
    greatest(count(*) OVER (PARTITION BY submission_type) - 200, 0) AS left_over
FROM chosen_submissions
QUALIFY place <= 200
