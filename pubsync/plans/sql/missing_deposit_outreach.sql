-- uses: eligibility_verdicts, lab_links
SELECT user_id, count(*) AS missing_works, count(*) FILTER (contacts = 1) AS sole_contact,
    min(reporting_date) AS oldest_date,
    list(pub_id ORDER BY reporting_date, pub_id)[:10] AS first_pub_ids
FROM (
    SELECT pub_id, user_id, count(*) OVER (PARTITION BY pub_id) AS contacts
    FROM lab_links GROUP BY pub_id, user_id)
JOIN eligibility_verdicts USING (pub_id)
JOIN publications USING (pub_id)
WHERE verdict IN ('no_record', 'no_file')
GROUP BY user_id
