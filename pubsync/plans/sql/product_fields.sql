-- uses: citation_fields, current_record_rows
SELECT pub_id,
    CASE
        WHEN kind IN ('journal article', 'internet publication') THEN 'JA'
        WHEN kind IN ('conference papers', 'poster') THEN 'CO'
        WHEN kind IN ('book', 'chapter') THEN 'B'
        WHEN kind = 'report' THEN 'TR'
    END AS product_type,
    CASE product_type WHEN 'JA' THEN 'AM' END AS journal_type,
    CASE product_type WHEN 'JA' THEN c.journal_name END AS journal_name,
    CASE product_type WHEN 'JA' THEN c.volume END AS volume,
    CASE product_type WHEN 'JA' THEN c.issue END AS issue,
    CASE kind WHEN 'conference papers' THEN 'A' WHEN 'poster' THEN 'O' END AS conference_type,
    CASE product_type WHEN 'CO' THEN if(c.conference_name != '', c.conference_name, c.journal_name)
    END AS conference_information,
    [
        {'type': 'OTHER_ID', 'value': concat('ark:/13030/', repo_id)},
        {'type': 'OTHER_ID', 'value': public_url},
        {'type': 'RN', 'value': CASE
            WHEN report_number IS NULL THEN 'None'
            WHEN report_number LIKE 'LBNL-%' THEN report_number
            ELSE 'LBNL-' || report_number END}
    ] AS identifiers
FROM citation_fields c
JOIN current_record_rows USING (pub_id)
JOIN (SELECT pub_id, lower(rtrim(pub_type, ' ')) AS kind FROM publications) USING (pub_id)
