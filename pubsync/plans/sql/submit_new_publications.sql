-- uses: added_works, sent_values, last_replies, media_outcomes
WITH uploads AS (
    SELECT w.registry_id, media_response_code, media_id, media_file_id, file_size AS sent_size,
        CASE WHEN filename NOT IN ('', 'None', 'Null') THEN filename END AS sent_filename
    FROM added_works w
    JOIN last_replies r ON r.stage = 'media_create' AND r.request_key = w.registry_id
    JOIN media_outcomes USING (reply_id)
    WHERE served AND http_status IS NOT NULL
)
SELECT * FROM submission_ledger
UNION ALL BY NAME
SELECT *, DATE '2025-09-15' AS date_stamp
FROM (SELECT registry_id, pub_id FROM added_works)
JOIN sent_values USING (pub_id)
LEFT JOIN uploads USING (registry_id)
