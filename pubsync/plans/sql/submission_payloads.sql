-- uses: chosen_submissions, citation_fields, product_fields, payload_contributors
SELECT submission_type, request_key, s.pub_id AS site_unique_id, s.title,
    c.reporting_date AS publication_date, file_size AS product_size, s.doi,
    r.abstract AS description, product_type, journal_type, f.journal_name, f.volume, f.issue,
    conference_type,
    CASE
        WHEN submission_type = 'NEW' THEN conference_information
        WHEN product_type = 'CO' THEN if(p.conference_name != '', p.conference_name, c.journal_name)
    END AS conference_information,
    identifiers, persons, organizations
FROM chosen_submissions s
JOIN publications p USING (pub_id)
JOIN citation_fields c USING (pub_id)
JOIN product_fields f USING (pub_id)
JOIN payload_contributors USING (pub_id)
JOIN publication_record r USING (record_id)
