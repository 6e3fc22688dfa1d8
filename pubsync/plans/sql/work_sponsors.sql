-- uses: agency_links
SELECT pub_id, coalesce(sponsors, []) AS sponsors
FROM publications LEFT JOIN (
    SELECT pub_id, list({'type': 'SPONSOR', 'name': funder_name} ORDER BY grant_id) AS sponsors
    FROM agency_links GROUP BY pub_id
) USING (pub_id)
