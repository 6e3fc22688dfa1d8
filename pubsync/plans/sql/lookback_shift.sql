-- uses: keyed_records, keyed_ledger, agency_links, lab_links, eligibility_verdicts
WITH days (name, as_of, cutoff) AS (VALUES
    ('september', DATE '2025-09-15', DATE '2023-10-01'),
    ('october', DATE '2025-10-01', DATE '2022-10-01'),
    ('january', DATE '2026-01-01', DATE '2024-10-01')
), current_then AS (
    SELECT * FROM keyed_records JOIN days ON created_when >= cutoff
    WHERE lower(rtrim(data_source, ' ')) = 'repository'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY name, pub_id)
)
SELECT pub_id,
    max(record_id) FILTER (name = 'september') AS record_september,
    max(record_id) FILTER (name = 'october') AS record_october,
    max(record_id) FILTER (name = 'january') AS record_january
FROM current_then r JOIN publications USING (pub_id)
WHERE reporting_date >= cutoff
    AND pub_id IN (SELECT pub_id FROM eligibility_verdicts WHERE verdict != 'type')
    AND pub_id IN (SELECT pub_id FROM agency_links)
    AND pub_id IN (SELECT pub_id FROM lab_links)
    AND EXISTS (
        FROM record_file f
        WHERE f.record_id = r.record_id AND filename IS NOT NULL AND source_url IS NOT NULL
            AND file_id NOT ILIKE '%/supp/%' AND coalesce(embargo_release_date < as_of, true))
    AND NOT EXISTS (FROM keyed_ledger l WHERE l.doi_key = r.doi_key)
    AND NOT EXISTS (FROM keyed_ledger l WHERE l.repo_key = r.repo_key)
GROUP BY pub_id
