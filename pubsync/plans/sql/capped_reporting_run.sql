-- uses: reporting_run, chosen_submissions, added_works
WITH numbered AS (
    SELECT *,
        (row_number() OVER (of_type ORDER BY pub_id, registry_id) - 1) // 200 + 1 AS batch_no,
        count(*) OVER of_type AS items
    FROM chosen_submissions
    WINDOW of_type AS (PARTITION BY submission_type)
),
batches AS (
    SELECT coalesce(n.registry_id, a.registry_id) AS registry_id, n.submission_type, batch_no,
        greatest(items - 200 * batch_no, 0) AS left_over
    FROM numbered n LEFT JOIN added_works a ON n.submission_type = 'NEW' AND a.pub_id = n.pub_id
)
SELECT * FROM reporting_run LEFT JOIN batches USING (registry_id)
