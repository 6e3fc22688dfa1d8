SELECT pub_id, grant_id, funder_name, lower(trim(funder_name, ' ')) AS funder
FROM grant_publication JOIN funding_grant USING (grant_id)
WHERE funder_name ILIKE '%USDOE%'
