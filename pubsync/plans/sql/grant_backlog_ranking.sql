-- uses: eligibility_verdicts, agency_links
SELECT funder,
    (row_number() OVER (PARTITION BY funder ORDER BY unreported DESC, grant_id))::INT AS place,
    grant_id, due_works, unreported
FROM (
    SELECT funder, grant_id, count(DISTINCT pub_id) AS due_works,
        count(DISTINCT pub_id) FILTER (verdict != 'sent') AS unreported
    FROM agency_links JOIN eligibility_verdicts USING (pub_id)
    WHERE due GROUP BY funder, grant_id)
WHERE unreported > 0
QUALIFY place <= 10
