-- uses: media_outcomes, distinct_replies
WITH states AS (
    SELECT o.registry_id, reply_id, received_at, media_file_id,
        CASE WHEN update_action = 'tombstone' THEN 'deleted' WHEN success THEN 'stored'
            ELSE 'failed' END AS media_state
    FROM media_outcomes o JOIN distinct_replies USING (reply_id)
    WHERE o.registry_id IS NOT NULL AND update_action != 'skip'
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY registry_id ORDER BY reply_id) - row_number()
        OVER (PARTITION BY registry_id, media_state, media_file_id ORDER BY reply_id) AS run
    FROM states
), versions AS (
    SELECT registry_id, media_state, media_file_id, count(*) AS replies, min(reply_id) AS first_id,
        arg_min(received_at, reply_id) AS valid_from
    FROM runs GROUP BY registry_id, media_state, media_file_id, run
)
SELECT registry_id, (row_number() OVER history)::INT AS version_no, media_state, media_file_id,
    replies, valid_from, lead(valid_from) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY registry_id ORDER BY first_id)
