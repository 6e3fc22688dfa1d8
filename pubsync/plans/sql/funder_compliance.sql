-- uses: eligibility_verdicts, agency_links
SELECT coalesce(l.funder, 'ALL') AS funder, coalesce(v.fiscal_year, 0) AS fiscal_year,
    count(DISTINCT pub_id) AS works,
    count(DISTINCT pub_id) FILTER (verdict = 'sent') AS sent,
    count(DISTINCT pub_id) FILTER (verdict = 'new') AS waiting,
    count(DISTINCT pub_id) FILTER (verdict = 'embargo') AS embargoed,
    count(DISTINCT pub_id) FILTER (verdict IN ('no_record', 'no_file')) AS undeposited,
    sent / nullif(works, 0) AS sent_share
FROM eligibility_verdicts v JOIN agency_links l USING (pub_id)
WHERE due
GROUP BY CUBE (l.funder, v.fiscal_year)
