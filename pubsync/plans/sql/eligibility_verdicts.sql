-- uses: agency_links, lab_links, current_record_rows, deposited_files, ledger_matches
WITH judged AS (
    SELECT p.pub_id,
        CASE
            WHEN pub_type IS NULL OR lower(rtrim(pub_type, ' ')) NOT IN (
                'book', 'chapter', 'conference papers', 'internet publication', 'journal article',
                'poster', 'report') THEN 'type'
            WHEN reporting_date IS NULL OR reporting_date < DATE '2023-10-01' THEN 'date'
            WHEN p.pub_id NOT IN (SELECT pub_id FROM agency_links) THEN 'funder'
            WHEN p.pub_id NOT IN (SELECT pub_id FROM lab_links) THEN 'affiliation'
            WHEN r.record_id IS NULL THEN 'no_record'
            WHEN p.pub_id NOT IN (SELECT pub_id FROM deposited_files) THEN 'no_file'
            WHEN p.pub_id NOT IN (
                SELECT pub_id FROM deposited_files
                WHERE embargo_release_date IS NULL OR embargo_release_date < DATE '2025-09-15'
            ) THEN 'embargo'
            WHEN p.pub_id IN (SELECT pub_id FROM ledger_matches WHERE by_doi OR by_repo_id)
                THEN 'sent'
            ELSE 'new'
        END AS verdict,
        (year(reporting_date) + (month(reporting_date) >= 10)::INT)::INT AS fiscal_year,
        r.record_id
    FROM publications p LEFT JOIN current_record_rows r USING (pub_id)
)
SELECT pub_id, verdict, verdict NOT IN ('type', 'date', 'funder', 'affiliation') AS due,
    fiscal_year, record_id
FROM judged
