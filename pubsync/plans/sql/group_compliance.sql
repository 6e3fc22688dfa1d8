-- uses: eligibility_verdicts, lab_links
WITH shares AS (
    SELECT lab_group, fiscal_year, count(DISTINCT pub_id) AS works,
        count(DISTINCT pub_id) FILTER (verdict = 'sent') AS sent, sent / works AS sent_share
    FROM eligibility_verdicts JOIN lab_links USING (pub_id)
    WHERE due GROUP BY lab_group, fiscal_year
)
SELECT *,
    (SELECT 1 + count(*) FROM shares other
        WHERE other.fiscal_year = s.fiscal_year AND other.sent * s.works > s.sent * other.works
    )::INT AS share_rank,
    (SELECT sent_share FROM shares other
        WHERE other.lab_group = s.lab_group AND other.fiscal_year = s.fiscal_year - 1
    ) AS previous_share
FROM shares s
