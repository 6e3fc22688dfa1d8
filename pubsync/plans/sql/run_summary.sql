-- uses: run_outcome_log
SELECT run_stage, count(outcome) AS selected,
    count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'failure') AS failures,
    count(*) FILTER (outcome = 'not_attempted') AS not_attempted,
    successes / nullif(successes + failures, 0) AS success_rate
FROM (VALUES ('new_metadata'), ('new_media'), ('metadata_update'), ('media_update')) s (run_stage)
LEFT JOIN run_outcome_log USING (run_stage)
GROUP BY run_stage
