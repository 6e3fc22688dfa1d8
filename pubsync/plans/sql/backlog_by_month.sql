-- uses: eligibility_verdicts, current_records, ledger_matches
WITH works AS (
    SELECT date_trunc('month', created_when)::DATE AS arrival,
        CASE verdict WHEN 'sent' THEN greatest(arrival, date_trunc('month', first_sent)::DATE)
        END AS clearing
    FROM eligibility_verdicts
    JOIN current_records USING (pub_id)
    LEFT JOIN (
        SELECT m.pub_id, min(date_stamp) AS first_sent
        FROM ledger_matches m JOIN submission_ledger USING (registry_id)
        WHERE by_doi OR by_repo_id GROUP BY m.pub_id
    ) USING (pub_id)
    WHERE verdict IN ('sent', 'new')
), months AS (
    SELECT unnest(generate_series(
        min(arrival), max(greatest(arrival, clearing)), INTERVAL 1 MONTH))::DATE AS month_start
    FROM works
)
SELECT month_start,
    count(*) FILTER (arrival = month_start) AS arrived,
    count(*) FILTER (clearing = month_start) AS cleared,
    count(*) FILTER (clearing IS NULL OR clearing > month_start) AS backlog
FROM months JOIN works ON arrival <= month_start
GROUP BY month_start
