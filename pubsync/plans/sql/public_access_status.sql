-- uses: eligibility_verdicts, ledger_matches
WITH pairs AS (
    SELECT pub_id, registry_id FROM ledger_matches
    UNION
    SELECT pub_id, registry_id FROM submission_ledger
),
judged AS (
    SELECT pub_id, p.registry_id,
        CASE
            WHEN r.registry_id IS NULL THEN 1
            WHEN hidden_flag THEN 2
            WHEN workflow_status IS DISTINCT FROM 'R' THEN 3
            WHEN coalesce(list_sum([len(m.files) FOR m IN media]), 0) = 0 THEN 4
            ELSE 5
        END AS level
    FROM pairs p LEFT JOIN registry_record r ON r.registry_id = p.registry_id
)
SELECT pub_id, fiscal_year, verdict, count(registry_id) AS submissions,
    first(registry_id ORDER BY level DESC, registry_id) AS registry_id,
    coalesce(
        ['missing', 'hidden', 'unreleased', 'no_full_text', 'public'][max(level)], 'unreported'
    ) AS access
FROM eligibility_verdicts LEFT JOIN judged USING (pub_id)
WHERE due
GROUP BY pub_id, fiscal_year, verdict
